"""DuckDB reference queries for the accuracy reports."""

from loadcast.plans.common_sql import (
    WALL_CLOCK_LOAD,
    CURRENT_FORECAST,
    MARKET_VALUES,
    OBSERVATIONS,
    SPLIT_OBSERVATIONS,
)
from loadcast.plans.features_sql import SPLIT_FEATURES

COMPARABLE_PREDICTIONS = f"""(
    SELECT * FROM model_predictions
    WHERE isfinite(y_true) AND isfinite(median_gbt) AND isfinite(squared_gbt) AND isfinite(forest)
        AND isfinite(load_forecast) AND isfinite(lag_364)
)"""

METHOD_PREDICTIONS = f"""(
    SELECT row_id, zone_id, ts, y_true,
        unnest(['median_gbt', 'squared_gbt', 'forest', 'load_forecast', 'lag_364', 'mean', 'mix']) AS method,
        unnest([
            median_gbt, squared_gbt, forest, load_forecast, lag_364, (2 * median_gbt + forest) / 3,
            CASE WHEN hour(ts) BETWEEN 10 AND 13 THEN forest ELSE median_gbt END
        ]) AS mw
    FROM {COMPARABLE_PREDICTIONS}
)"""

_WAPE = "sum(abs(mw - y_true)) / nullif(sum(y_true), 0)"

BLENDED_PREDICTIONS = f"""
SELECT row_id, method AS series, zone_id, ts, mw FROM {METHOD_PREDICTIONS}
UNION ALL
SELECT row_id, 'y_true', zone_id, ts, y_true FROM {COMPARABLE_PREDICTIONS}"""

WAPE_SCORES = f"SELECT zone_id, method, count(*) AS n_rows, {_WAPE} AS wape FROM {METHOD_PREDICTIONS} GROUP BY ALL"

WAPE_BY_MONTH = f"""
SELECT zone_id, year(ts)::INT AS year, month(ts)::INT AS month, method, sum(y_true) AS month_total, zone_total,
    {_WAPE} AS wape, sum(abs(mw - y_true) / nullif(zone_total, 0)) AS contribution
FROM {METHOD_PREDICTIONS}
JOIN (SELECT zone_id, sum(y_true) AS zone_total FROM {COMPARABLE_PREDICTIONS} GROUP BY ALL) USING (zone_id)
GROUP BY ALL"""

WAPE_BY_HOUR = f"""
SELECT hour(ts)::INT AS hour, method, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones, {_WAPE} AS wape
FROM {METHOD_PREDICTIONS} GROUP BY ALL"""

SELECT_BEST_MODEL = f"""
SELECT zone_id, CASE WHEN f < s THEN 'forest' WHEN s <= f THEN 'squared_gbt' END AS winner, least(s, f) AS winner_wape,
    CASE WHEN m <= least(s, f) THEN 'median_gbt' ELSE winner END AS best_of_three, least(m, s, f) AS best_wape
FROM (
    SELECT zone_id, max(wape) FILTER (method = 'median_gbt') AS m, max(wape) FILTER (method = 'squared_gbt') AS s,
        max(wape) FILTER (method = 'forest') AS f
    FROM ({WAPE_SCORES}) GROUP BY ALL
)"""

LAG_BASELINE_CONTEST = f"""
WITH known AS (SELECT zone_id, ts, actual_load AS mw FROM {OBSERVATIONS} WHERE actual_load IS NOT NULL)
SELECT r.zone_id, count(*) AS n_rows,
    sum(abs(a.mw - actual_load)) / nullif(sum(actual_load), 0) AS wape_lag_3,
    sum(abs(b.mw - actual_load)) / nullif(sum(actual_load), 0) AS wape_lag_7,
    CASE WHEN wape_lag_7 < wape_lag_3 THEN 'lag_7' WHEN wape_lag_3 IS NOT NULL THEN 'lag_3' END AS winner
FROM {SPLIT_OBSERVATIONS} r
JOIN known a ON a.zone_id = r.zone_id AND a.ts = r.ts - INTERVAL 3 DAY
JOIN known b ON b.zone_id = r.zone_id AND b.ts = r.ts - INTERVAL 7 DAY
WHERE split = 'holdout' AND actual_load IS NOT NULL GROUP BY r.zone_id"""

BASELINE_BACKTEST = f"""
SELECT zone_id, holiday, method, count(*) AS n_rows, {_WAPE} AS wape FROM (
    SELECT zone_id, holiday, actual_load AS y_true, unnest(['load_forecast', 'lag_3', 'lag_7', 'lag_364']) AS method,
        unnest([load_forecast, lag_3, lag_7, lag_364]) AS mw
    FROM {SPLIT_FEATURES} WHERE year(ts) >= 2025 AND ts < origin
) WHERE mw IS NOT NULL GROUP BY ALL"""

PUBLISHED_FORECAST_ACCURACY = f"""
SELECT zone_id, ceil((epoch_us(ts) - epoch_us(origin)) / 86400000000)::INT AS lead_day, count(*) AS n_pairs,
    sum(abs(mw - actual_load)) / nullif(sum(actual_load), 0) AS wape, avg(mw - actual_load) AS bias_mw
FROM (SELECT zone_id, origin, ts, first(forecast ORDER BY row_id) AS mw FROM explained_forecasts GROUP BY ALL)
JOIN {WALL_CLOCK_LOAD} USING (zone_id, ts)
WHERE isfinite(mw) AND actual_load IS NOT NULL GROUP BY ALL"""

FORECAST_VS_OPERATOR = f"""
SELECT zone_id, ts, origin, forecast, load_forecast, forecast - load_forecast AS difference_mw
FROM {CURRENT_FORECAST} LEFT JOIN (
    SELECT zone_id, timezone('Europe/Rome', instant) AS ts, first(mw ORDER BY instant) AS load_forecast
    FROM (SELECT zone_id, ts AS instant, mw FROM {MARKET_VALUES} WHERE series = 'load_forecast') GROUP BY ALL
) USING (zone_id, ts)"""
