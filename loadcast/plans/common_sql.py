"""Subqueries shared by the DuckDB reference queries. They favour readability over speed and use the default settings."""

from collections.abc import Iterable

from loadcast.settings import MEASURE_COLUMNS, RAW_VARIABLES
from loadcast.sources.schemas import PUBLISHED_FEATURES


def format_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Substitute each name for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def finite_or_null(names: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values with null."""
    return format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", names)


def parse_strict_timestamp(expr: str) -> str:
    """Build SQL that parses ``expr`` as exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``, yielding null otherwise."""
    pattern = r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
    is_well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_cast({expr} AS TIMESTAMP) END"


RAW_VARIABLES_SQL = ", ".join(RAW_VARIABLES)
SHAP_COLUMNS = [f"{feature}_shap" for feature in PUBLISHED_FEATURES]

USABLE_LEAD_FILTER = (
    "valid_time BETWEEN run_time + INTERVAL 24 HOUR AND run_time + INTERVAL 119 HOUR"
)
BBOX_FILTER = "latitude BETWEEN lat - 0.25 AND lat + 0.25 AND longitude BETWEEN lon - 0.25 AND lon + 0.25"

LATEST_WEATHER = f"""(
    SELECT site_id, valid_time, run_time, row_id, {finite_or_null(RAW_VARIABLES)}
    FROM weather_runs WHERE {USABLE_LEAD_FILTER}
    QUALIFY row_number() OVER (PARTITION BY site_id, valid_time ORDER BY run_time DESC, row_id) = 1
)"""

ZONE_TEMPERATURE = f"""(
    SELECT zone_id, valid_time, median(temp_k) - 273.15 AS c
    FROM {LATEST_WEATHER} JOIN sites USING (site_id)
    WHERE slot <> 3 AND temp_k IS NOT NULL GROUP BY ALL
)"""

LANDED_GRID = f"""(
    SELECT * REPLACE ({finite_or_null(RAW_VARIABLES)}) FROM (
        SELECT DISTINCT slice_id, site_id AS slice_site, run_time, step_hours, latitude, longitude,
            coalesce(valid_time, run_time + to_hours(step_hours)) AS valid_time,
            coalesce(u10, u_wind_10m) AS u10, coalesce(v10, v_wind_10m) AS v10,
            coalesce(d2m, dewpoint_2m) AS dewpoint_k, coalesce(t2m, temperature_2m) AS temp_k,
            coalesce(sp, surface_pressure) AS surface_pressure_pa
        FROM weather_grid JOIN weather_slices USING (slice_id) WHERE status = 'ok'
    )
)"""

REQUESTED_GRID = f"(SELECT * FROM {LANDED_GRID} WHERE run_time = run_time::DATE AND step_hours BETWEEN 24 AND 119)"

FEED_WITH_SERIES = f"""(
    SELECT msg_id, zone_id, ts, fetched_at, {finite_or_null(["mw"])}, CASE
        WHEN kind IN ('actual_load', 'load_forecast') THEN kind
        WHEN kind = 'generation' AND psr_type = 'B19' THEN 'wind'
        WHEN kind = 'generation' AND psr_type = 'B16' THEN 'solar'
        WHEN kind = 'generation_forecast' AND psr_type = 'B19' THEN 'wind_forecast'
        WHEN kind = 'generation_forecast' AND psr_type = 'B16' THEN 'solar_forecast'
    END AS series
    FROM market_feed
)"""

QUALIFY_LATEST_REVISION = "QUALIFY row_number() OVER (PARTITION BY zone_id, series, ts ORDER BY fetched_at DESC, msg_id DESC) = 1"
MARKET_VALUES = f"(SELECT * FROM {FEED_WITH_SERIES} WHERE series IS NOT NULL {QUALIFY_LATEST_REVISION})"
ACTUAL_LOAD = f"(SELECT zone_id, ts, mw AS actual_load FROM {MARKET_VALUES} WHERE series = 'actual_load')"

WALL_CLOCK_LOAD = f"""(
    SELECT zone_id, timezone('Europe/Rome', instant) AS ts, first(actual_load ORDER BY instant) AS actual_load
    FROM {ACTUAL_LOAD} AS by_instant (zone_id, instant, actual_load) GROUP BY ALL
)"""

OBSERVATIONS = f"""(
    SELECT zone_id, ts, {finite_or_null(MEASURE_COLUMNS)} FROM load_dataset
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY row_id) = 1
)"""

SPLIT_OBSERVATIONS = f"""(
    SELECT *, CASE
        WHEN ts < origin - INTERVAL 7 DAY THEN 'train'
        WHEN ts < origin THEN 'holdout'
        WHEN ts > origin AND ts < origin + INTERVAL 3 DAY THEN 'horizon'
        ELSE 'unused'
    END AS split
    FROM (
        SELECT *, min(ts) FILTER (actual_load IS NULL AND year(ts) >= 2021) OVER (PARTITION BY zone_id) AS origin
        FROM {OBSERVATIONS}
    )
)"""

CURRENT_FORECAST = f"""(
    SELECT zone_id, ts, origin, {finite_or_null(["forecast", *SHAP_COLUMNS])} FROM explained_forecasts
    QUALIFY row_number() OVER (PARTITION BY zone_id, ts ORDER BY origin DESC, row_id) = 1
)"""
