"""DuckDB SQL query for the zones that cannot be forecast, with the reason each is skipped."""

from loadcast.plans.common_sql import OBSERVATIONS

SKIPPED_ZONES = f"""
WITH placed AS (
    SELECT zone_id, ts, year(ts) >= 2023 AS recent,
        min(ts) FILTER (actual_load IS NULL AND year(ts) >= 2021) OVER (PARTITION BY zone_id) AS origin
    FROM {OBSERVATIONS}
), zones AS (
    SELECT zone_id, origin,
        count(*) FILTER (recent AND ts < origin - INTERVAL 7 DAY) AS n_train,
        count(*) FILTER (recent AND ts >= origin - INTERVAL 7 DAY AND ts < origin) AS n_holdout,
        count(*) FILTER (recent AND ts > origin AND ts < origin + INTERVAL 3 DAY) AS n_horizon
    FROM placed GROUP BY zone_id, origin
)
SELECT zone_id, CASE
    WHEN origin IS NULL THEN 'no_origin'
    WHEN n_train = 0 THEN 'no_training_rows'
    WHEN n_holdout = 0 THEN 'no_holdout_rows'
    WHEN n_horizon = 0 THEN 'no_horizon_rows'
END AS reason, * EXCLUDE (zone_id)
FROM zones WHERE reason IS NOT NULL"""
