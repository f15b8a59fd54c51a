"""DuckDB SQL for the expected final state of each streaming table after all input has been processed."""

from loadcast.plans.common_sql import (
    WALL_CLOCK_LOAD,
    CURRENT_FORECAST,
    BBOX_FILTER,
    ACTUAL_LOAD,
    FEED_WITH_SERIES,
    LATEST_WEATHER,
    REQUESTED_GRID,
    RAW_VARIABLES_SQL,
)
from loadcast.plans.explain_sql import FORECAST_BUCKETS, BUCKETED_REQUESTS
from loadcast.plans.market_sql import UNFILTERED_MARKET_TABLE

LIVE_WEATHER = f"SELECT * FROM {LATEST_WEATHER}"

SITE_WEATHER_CELLS = f"""
SELECT site_id, slice_id, run_time, step_hours, latitude, longitude, valid_time, {RAW_VARIABLES_SQL}
FROM {REQUESTED_GRID} JOIN sites ON {BBOX_FILTER}"""

LIVE_MARKET = UNFILTERED_MARKET_TABLE

HOURLY_LOAD = f"""
SELECT zone_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, count(actual_load) AS n_known,
    avg(actual_load) AS mean_load, max(actual_load) AS peak_load
FROM {ACTUAL_LOAD} GROUP BY ALL"""

FEED_STATUS = f"""
SELECT zone_id, series, count(*) AS n_rows, max(ts) FILTER (mw IS NOT NULL) AS last_observed,
    max(fetched_at) AS last_fetch, count(*) FILTER (epoch_us(fetched_at) - epoch_us(ts) > 72 * 3600000000) AS n_late
FROM {FEED_WITH_SERIES} WHERE series IS NOT NULL GROUP BY ALL"""

DAILY_ERRORS = f"""
SELECT zone_id, ts::DATE AS forecast_date, count(*) AS n_pairs,
    sum(abs(forecast - actual_load)) / nullif(sum(actual_load), 0) AS wape
FROM {CURRENT_FORECAST} JOIN {WALL_CLOCK_LOAD} USING (zone_id, ts)
WHERE forecast IS NOT NULL AND actual_load IS NOT NULL GROUP BY ALL"""

ANSWERS = f"""
SELECT request_id, zone_id,
    CASE WHEN bucket IS NULL THEN 'bad_request' WHEN n_rows IS NULL THEN 'not_found' ELSE 'ok' END AS status,
    forecast, shap_map AS shap
FROM {BUCKETED_REQUESTS} LEFT JOIN {FORECAST_BUCKETS} USING (zone_id, grain, bucket)"""
