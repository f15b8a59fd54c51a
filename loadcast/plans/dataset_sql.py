"""DuckDB reference queries for the reports on the modelling table."""

from loadcast.plans.common_sql import (
    OBSERVATIONS,
    SPLIT_OBSERVATIONS,
    format_each,
    finite_or_null,
)
from loadcast.settings import MARKET_COLUMNS, WEATHER_COLUMNS

DATASET_CSV_EXPORT = f"""
SELECT row_id, zone_id, ts, row_number() OVER (PARTITION BY zone_id ORDER BY ts, row_id) AS seq,
    {finite_or_null(MARKET_COLUMNS)}, [{format_each("CASE WHEN isfinite({0}) THEN {0} END", WEATHER_COLUMNS)}] AS weather
FROM load_dataset"""

_NEIGHBOURS = """
    last_value({0} IGNORE NULLS) OVER back AS {0}_y0, max(x) FILTER ({0} IS NOT NULL) OVER back AS {0}_x0,
    last_value({0} IGNORE NULLS) OVER ahead AS {0}_y1, min(x) FILTER ({0} IS NOT NULL) OVER ahead AS {0}_x1"""

_LINEAR_INTERPOLATION = "coalesce({0}, {0}_y0 + ({0}_y1 - {0}_y0) * (x - {0}_x0) / ({0}_x1 - {0}_x0), {0}_y0) AS {0}"

INTERPOLATE_LINEAR = f"""
SELECT zone_id, ts,
    {format_each(_LINEAR_INTERPOLATION, MARKET_COLUMNS)},
    {format_each("(around.{0} IS NULL AND {0}_y0 IS NOT NULL)::INT", MARKET_COLUMNS, " + ")} AS n_filled
FROM (
    SELECT *, {format_each(_NEIGHBOURS, MARKET_COLUMNS)}
    FROM (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY ts) AS x FROM {OBSERVATIONS})
    WINDOW back AS (PARTITION BY zone_id ORDER BY x), ahead AS (PARTITION BY zone_id ORDER BY x DESC)
) around"""

FORECAST_ORIGINS = f"""
SELECT zone_id, origin, max(ts) FILTER (actual_load IS NOT NULL) AS last_observed, count(*) AS n_rows,
    count(actual_load) FILTER (ts > origin) AS n_known_after
FROM {SPLIT_OBSERVATIONS} GROUP BY ALL"""

SPLIT_HOLDOUT = f"SELECT zone_id, ts, origin, split, actual_load FROM {SPLIT_OBSERVATIONS} WHERE year(ts) >= 2023"

SPLIT_BACKTEST = f"""
SELECT zone_id, ts, CASE WHEN year(ts) < 2025 THEN 'train' ELSE 'test' END AS split, actual_load
FROM {SPLIT_OBSERVATIONS} WHERE year(ts) IN (2023, 2024) OR year(ts) >= 2025 AND ts < origin"""

_TRAILING_YEAR = f"""(
    SELECT zone_id, ts, origin, actual_load, count(actual_load) OVER past_year AS n_known,
        sum(actual_load) OVER past_year AS rolling_sum, avg(actual_load) OVER past_year AS rolling_mean
    FROM {SPLIT_OBSERVATIONS} WHERE year(ts) >= 2021
    WINDOW past_year AS (PARTITION BY zone_id ORDER BY epoch_us(ts) RANGE 365 * 86400000000 - 1 PRECEDING)
)"""

ROLLING_YEAR_LOAD = (
    f"SELECT zone_id, ts, n_known, rolling_sum, rolling_mean FROM {_TRAILING_YEAR}"
)

LEVEL_RESCALE = f"""
WITH rolling AS {_TRAILING_YEAR},
anchors AS (SELECT zone_id, last(rolling_sum ORDER BY ts) AS anchor_sum FROM rolling WHERE ts < origin GROUP BY ALL)
SELECT zone_id, ts, actual_load, rolling_sum, anchor_sum,
    actual_load * rolling_sum / nullif(anchor_sum, 0) AS rescaled_load
FROM rolling LEFT JOIN anchors USING (zone_id)"""
