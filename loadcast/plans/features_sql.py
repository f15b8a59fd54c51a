"""DuckDB SQL equivalents of the feature jobs."""

from loadcast.operators.features import (
    CATEGORY_CARDINALITIES,
    CDD_COLUMNS,
    FEATURES,
    HDD_COLUMNS,
    NUMERIC_FEATURES,
)
from loadcast.plans.common_sql import OBSERVATIONS, SPLIT_OBSERVATIONS, format_each
from loadcast.settings import (
    MARKET_COLUMNS,
    MEASURE_COLUMNS,
    SLOTS,
    WEATHER_COLUMNS,
    WEATHER_VARIABLES,
)

_ZONE_SLOTS = (1, 2, 4, 5, 6, 7, 8, 9)
_DEGREE_DAYS = """
    CASE WHEN temp_k_{0} IS NOT NULL THEN greatest(18 - (temp_k_{0} - 273.15), 0) END AS hdd_{0},
    CASE WHEN temp_k_{0} IS NOT NULL THEN greatest(temp_k_{0} - 273.15 - 25, 0) END AS cdd_{0}"""

HOLIDAY_CODES = """
WITH flagged AS (
    SELECT DISTINCT zone_id, ts, (ts::DATE IN (SELECT holiday_date FROM holidays))::INT AS listed FROM load_dataset
)
SELECT r.*, p.listed AS holiday_prev, n.listed AS holiday_next, CASE
        WHEN r.listed = 1 OR strftime(r.ts, '%m-%d') = '12-24' THEN 1
        WHEN isodow(r.ts) = 1 AND n.listed = 1 OR isodow(r.ts) = 5 AND p.listed = 1 THEN 2
        ELSE 0
    END AS holiday
FROM flagged r
LEFT JOIN flagged p ON p.zone_id = r.zone_id AND p.ts = r.ts - INTERVAL 1 DAY
LEFT JOIN flagged n ON n.zone_id = r.zone_id AND n.ts = r.ts + INTERVAL 1 DAY"""

SPLIT_FEATURES = f"""(
    WITH coded AS (SELECT * FROM {SPLIT_OBSERVATIONS} JOIN ({HOLIDAY_CODES}) USING (zone_id, ts)),
    lagged AS (
        SELECT r.*, a.actual_load AS lag_3, b.actual_load AS lag_7, c.actual_load AS lag_364,
            list_median([{format_each("r.temp_k_{0}", _ZONE_SLOTS)}]) AS temp_k_median
        FROM coded r
        LEFT JOIN coded a ON a.zone_id = r.zone_id AND a.ts = r.ts - INTERVAL 3 DAY
        LEFT JOIN coded b ON b.zone_id = r.zone_id AND b.ts = r.ts - INTERVAL 7 DAY
        LEFT JOIN coded c ON c.zone_id = r.zone_id AND c.ts = r.ts - to_days(364 + (r.holiday = 1)::INT)
        WHERE year(r.ts) >= 2023
    )
    SELECT *, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday, month(ts)::INT AS month,
        month(ts) = 8 AS is_august, month(ts) = 12 AS is_december, temp_k_median AS temp_median,
        {format_each(_DEGREE_DAYS, [*_ZONE_SLOTS, "median"])}
    FROM lagged
)"""

FEATURE_TABLE = f"""
SELECT zone_id, ts, hour, weekday, month, is_august, is_december, holiday, lag_3, lag_7, lag_364, temp_median,
    [{", ".join(HDD_COLUMNS)}] AS hdd, [{", ".join(CDD_COLUMNS)}] AS cdd,
    [{", ".join(MARKET_COLUMNS)}] AS market, [{", ".join(WEATHER_COLUMNS)}] AS weather
FROM {SPLIT_FEATURES}"""

CALENDAR_LOAD_PROFILE = f"""
SELECT zone_id, holiday, (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour, count(*) AS n_rows,
    avg(actual_load) AS mean_load, median(actual_load) AS median_load
FROM {OBSERVATIONS} JOIN ({HOLIDAY_CODES}) USING (zone_id, ts) WHERE actual_load IS NOT NULL GROUP BY ALL"""


def _zero_filled_training(relation: str, columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT zone_id, ts, {format_each("coalesce({0}, 0) AS {0}", columns)}
        FROM {relation} WHERE split = 'train' AND year(ts) >= 2023
    )"""


def _training_ranks(relation: str, columns: tuple[str, ...]) -> str:
    return f"""(
        SELECT zone_id, ts, name,
            rank() OVER (PARTITION BY zone_id, name ORDER BY x)
                + (count(*) OVER (PARTITION BY zone_id, name, x) - 1) / 2
                - (count(*) OVER (PARTITION BY zone_id, name) + 1) / 2 AS centred_rank
        FROM (
            SELECT zone_id, ts, unnest({list(columns)}) AS name, unnest([{", ".join(columns)}]) AS x
            FROM {_zero_filled_training(relation, columns)}
        )
    )"""


_SPEARMAN_RHO = "sum(a.centred_rank * b.centred_rank) / nullif(sqrt(sum(a.centred_rank ** 2) * sum(b.centred_rank ** 2)), 0)"
_ZSCORE = """
    CASE WHEN min({0}) OVER z < max({0}) OVER z THEN ({0} - avg({0}) OVER z) / stddev_samp({0}) OVER z END AS {0}"""

TRAINING_ZSCORES = f"""
SELECT zone_id, ts, {", ".join(MARKET_COLUMNS)},
    {", ".join(f"[{format_each(variable + '_{0}', SLOTS)}] AS {variable}" for variable in WEATHER_VARIABLES)}
FROM (
    SELECT zone_id, ts, {format_each(_ZSCORE, MEASURE_COLUMNS)}
    FROM {_zero_filled_training(SPLIT_OBSERVATIONS, MEASURE_COLUMNS)} WINDOW z AS (PARTITION BY zone_id)
)"""

SPEARMAN_MATRIX = f"""
WITH ranks AS {_training_ranks(SPLIT_OBSERVATIONS, MEASURE_COLUMNS)}
SELECT zone_id, a.name AS column_a, b.name AS column_b, count(*) AS n_rows, {_SPEARMAN_RHO} AS rho
FROM ranks a JOIN ranks b USING (zone_id, ts) WHERE a.name < b.name GROUP BY ALL HAVING rho IS NOT NULL"""

SELECT_FEATURES = f"""
WITH ranks AS {_training_ranks(SPLIT_FEATURES, ("actual_load", *NUMERIC_FEATURES))}
SELECT zone_id, b.name AS feature, {_SPEARMAN_RHO} AS rho, coalesce(abs(rho) > 0.2, false) AS selected
FROM ranks a JOIN ranks b USING (zone_id, ts)
WHERE a.name = 'actual_load' AND b.name <> 'actual_load' GROUP BY zone_id, b.name
UNION ALL
SELECT zone_id, unnest({list(CATEGORY_CARDINALITIES)}), NULL, true FROM (SELECT DISTINCT zone_id FROM ranks)"""

ENCODED_FEATURE_MATRIX = f"""
SELECT zone_id, ts, split, CASE WHEN split <> 'horizon' THEN actual_load END AS label,
    list(x ORDER BY feature) AS features
FROM (
    SELECT zone_id, ts, split, actual_load, unnest({list(FEATURES)}) AS feature,
        unnest([{format_each("{0}::DOUBLE", FEATURES)}]) AS x
    FROM (SELECT * REPLACE (month - 1 AS month) FROM {SPLIT_FEATURES}) WHERE split <> 'unused'
) JOIN ({SELECT_FEATURES}) USING (zone_id, feature)
WHERE selected GROUP BY ALL"""
