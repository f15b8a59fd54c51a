"""DuckDB SQL equivalents of the market jobs."""

from loadcast.plans.common_sql import (
    WALL_CLOCK_LOAD,
    QUALIFY_LATEST_REVISION,
    ACTUAL_LOAD,
    MARKET_VALUES,
    FEED_WITH_SERIES,
    ZONE_TEMPERATURE,
    format_each,
)
from loadcast.settings import MARKET_COLUMNS

_MARKET_RANGE_FILTER = "ts >= TIMESTAMPTZ '2020-12-31 23:00:00+00' AND ts < TIMESTAMPTZ '2025-04-13 12:00:00+00'"
_LAG_DAYS = (3, 7, 364, 365)

UNFILTERED_MARKET_TABLE = f"""
WITH winners AS {MARKET_VALUES},
{format_each("{0}_rows AS (SELECT zone_id, ts, mw AS {0} FROM winners WHERE series = '{0}')", MARKET_COLUMNS)},
actuals AS (
    SELECT * FROM actual_load_rows
    LEFT JOIN (SELECT * FROM wind_rows LEFT JOIN solar_rows USING (zone_id, ts)) USING (zone_id, ts)
),
forecasts AS (
    SELECT * FROM load_forecast_rows
    LEFT JOIN wind_forecast_rows USING (zone_id, ts) LEFT JOIN solar_forecast_rows USING (zone_id, ts)
)
SELECT * FROM actuals FULL JOIN forecasts USING (zone_id, ts)"""

MARKET_TABLE = f"SELECT * FROM ({UNFILTERED_MARKET_TABLE}) WHERE {_MARKET_RANGE_FILTER}"

MARKET_FEED_VALIDATION = f"""
SELECT zone_id, CASE
        WHEN series IS NULL THEN 'unknown_series'
        WHEN NOT ({_MARKET_RANGE_FILTER}) THEN 'out_of_range'
        WHEN epoch_us(ts) % 900000000 <> 0 THEN 'off_grid'
        WHEN mw IS NULL THEN 'no_value'
        ELSE 'ok'
    END AS verdict,
    count(*) AS n_rows, count(DISTINCT msg_id) AS n_messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM {FEED_WITH_SERIES} GROUP BY ALL"""

MARKET_REFRESH_UPSERT = f"""
WITH earlier AS (SELECT * FROM {FEED_WITH_SERIES} WHERE fetched_at < TIMESTAMPTZ '2025-04-06 00:00:00+00' {QUALIFY_LATEST_REVISION})
SELECT zone_id, series, ts, merged.mw, merged.fetched_at, earlier.mw AS old_mw, CASE
        WHEN earlier.msg_id IS NULL THEN 'inserted'
        WHEN merged.mw IS DISTINCT FROM earlier.mw THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM {MARKET_VALUES} merged LEFT JOIN earlier USING (zone_id, series, ts)"""

MARKET_WALL_CLOCK = f"""
SELECT zone_id, ts,
    local_ts || printf('+%02d:00', round(epoch(local_ts - timezone('UTC', ts)) / 3600)::INT) AS local_text, local_ts,
    row_number() OVER (PARTITION BY zone_id, local_ts ORDER BY ts)::INT AS occurrence, actual_load
FROM (SELECT *, date_trunc('second', timezone('Europe/Rome', ts)) AS local_ts FROM {ACTUAL_LOAD})"""

MARKET_GAPS = f"""
SELECT zone_id, ts AS last_before, lead(ts) OVER in_time AS first_after,
    (epoch_us(first_after) - epoch_us(ts)) // 60000000 AS gap_minutes,
    actual_load AS load_before, lead(actual_load) OVER in_time AS load_after
FROM {ACTUAL_LOAD} WHERE actual_load IS NOT NULL
WINDOW in_time AS (PARTITION BY zone_id ORDER BY ts) QUALIFY epoch_us(first_after) - epoch_us(ts) > 3600000000"""

FEED_LOAD_LAGS = f"""
WITH loads AS {WALL_CLOCK_LOAD}
SELECT r.zone_id, r.ts AS local_ts, r.actual_load, {format_each("d{0}.actual_load AS lag_{0}", _LAG_DAYS)},
    CASE WHEN strftime(r.ts, '%m-%d') = '12-24' OR r.ts::DATE IN (SELECT holiday_date FROM holidays)
        THEN lag_365 ELSE lag_364 END AS lag_year
FROM loads r
{format_each("LEFT JOIN loads d{0} ON d{0}.zone_id = r.zone_id AND d{0}.ts = r.ts - INTERVAL {0} DAY", _LAG_DAYS, " ")}"""

LOAD_TEMPERATURE_RESPONSE = f"""
SELECT l.zone_id, floor(c)::INT AS celsius, count(*) AS n_pairs, avg(actual_load) AS mean_load,
    max(actual_load) AS max_load
FROM {WALL_CLOCK_LOAD} l JOIN {ZONE_TEMPERATURE} t ON l.zone_id = t.zone_id AND ts = valid_time
WHERE actual_load IS NOT NULL GROUP BY ALL"""

OPERATOR_FORECAST_ACCURACY = f"""
WITH known AS (SELECT * FROM {MARKET_VALUES} WHERE mw IS NOT NULL)
SELECT zone_id, replace(a.series, 'actual_', '') AS quantity,
    date_trunc('month', timezone('Europe/Rome', ts))::DATE AS month_start, count(*) AS n_pairs,
    sum(abs(f.mw - a.mw)) / nullif(sum(a.mw), 0) AS wape, avg(f.mw - a.mw) AS bias_mw
FROM known a JOIN known f USING (zone_id, ts)
WHERE f.series = replace(a.series, 'actual_', '') || '_forecast' GROUP BY ALL"""
