"""DuckDB SQL equivalents of the weather jobs. Splines have no SQL form and are tested with a dense solver instead."""

from loadcast.plans.common_sql import (
    LATEST_WEATHER,
    USABLE_LEAD_FILTER,
    RAW_VARIABLES_SQL,
    ZONE_TEMPERATURE,
    format_each,
    finite_or_null,
    parse_strict_timestamp,
)
from loadcast.plans.grid_sql import WEATHER_SLICE_DECODE
from loadcast.settings import RAW_VARIABLES
from loadcast.sources.schemas import WEATHER_CSV_SCHEMA

_DERIVED_COLUMNS = """
    sqrt(u10 * u10 + v10 * v10) AS wind_speed,
    CASE WHEN u10 = 0 AND v10 = 0 THEN 180 ELSE (degrees(atan2(-u10, -v10)) + 360) % 360 END AS wind_deg,
    CASE WHEN temp_k + dewpoint_k IS NOT NULL THEN least(100,
        100 * exp(17.625 * (dewpoint_k - 273.15) / (243.04 + (dewpoint_k - 273.15)))
            / exp(17.625 * (temp_k - 273.15) / (243.04 + (temp_k - 273.15)))
    ) END AS humidity_rh"""

WEATHER_DERIVED_VARIABLES = f"""
SELECT row_id, site_id, valid_time, {_DERIVED_COLUMNS} FROM (SELECT * REPLACE ({finite_or_null(RAW_VARIABLES)}) FROM weather_runs)"""

WEATHER_HISTORY_UPDATE = f"""
SELECT site_id, valid_time, run_time, source, {RAW_VARIABLES_SQL}, {_DERIVED_COLUMNS} FROM (
    SELECT * REPLACE ({finite_or_null(RAW_VARIABLES)}), 'stored' AS source FROM weather_runs
    UNION ALL BY NAME
    SELECT *, 'new' AS source FROM ({WEATHER_SLICE_DECODE}) WHERE run_time = run_time::DATE
) WHERE {USABLE_LEAD_FILTER}
QUALIFY row_number() OVER (
    PARTITION BY site_id, valid_time ORDER BY run_time DESC, row_id NULLS LAST, slice_id, step_hours
) = 1"""

LATEST_VINTAGE = f"""
SELECT row_id, site_id, valid_time, run_time, {finite_or_null(RAW_VARIABLES)} FROM weather_runs WHERE {USABLE_LEAD_FILTER}
QUALIFY run_time = max(run_time) OVER (PARTITION BY site_id, valid_time)"""

WEATHER_RESAMPLE_FILL = f"""
WITH kept AS (SELECT *, valid_time AS ts FROM {LATEST_WEATHER}),
grid AS (
    SELECT site_id, unnest(generate_series(time_bucket(INTERVAL 15 MINUTE, min(ts)), max(ts), INTERVAL 15 MINUTE)) AS ts
    FROM kept GROUP BY site_id
)
SELECT site_id, ts, row_id IS NOT NULL AS observed,
    {format_each("last_value({0} IGNORE NULLS) OVER so_far AS {0}", ["run_time", *RAW_VARIABLES])}
FROM grid LEFT JOIN kept USING (site_id, ts) WINDOW so_far AS (PARTITION BY site_id ORDER BY ts)"""

WEATHER_DRIFT_BY_LEAD = f"""
WITH vintages AS (
    SELECT site_id, valid_time, run_time, first(temp_k ORDER BY row_id) AS kelvin
    FROM weather_runs WHERE {USABLE_LEAD_FILTER} GROUP BY site_id, valid_time, run_time HAVING isfinite(kelvin)
),
drifts AS (
    SELECT site_id, floor(epoch(valid_time - run_time) / 86400)::INT AS lead_day,
        kelvin - arg_max(kelvin, run_time) OVER same_time AS drift
    FROM vintages WINDOW same_time AS (PARTITION BY site_id, valid_time) QUALIFY run_time < max(run_time) OVER same_time
)
SELECT site_id, lead_day, count(*) AS n_pairs, avg(drift) AS bias_k, avg(abs(drift)) AS mean_abs_k,
    max(abs(drift)) AS max_abs_k
FROM drifts GROUP BY ALL"""

ZONE_DEGREE_DAYS = f"""
SELECT zone_id, valid_time::DATE AS weather_date, count(*) AS n_times, avg(c) AS mean_celsius,
    avg(greatest(18 - c, 0)) AS hdd, avg(greatest(c - 25, 0)) AS cdd
FROM {ZONE_TEMPERATURE} GROUP BY ALL"""

_CSV_RECORD_PATTERN = (
    "^"
    + ",".join(
        ['("(?:[^"]|"")*"(?:[^",][^,]*)?|[^",][^,]*|)'] * len(WEATHER_CSV_SCHEMA)
    )
    + "$"
)
_UNQUOTED_FIELD = r"""CASE WHEN fields.{0} LIKE '"%'
    THEN replace(regexp_replace(fields.{0}, '^"((?:[^"]|"")*)"', '\1'), '""', '"') ELSE fields.{0} END AS {0}"""
_IS_NUMBER = r"""({0} IN ('', 'NaN')
    OR regexp_full_match({0}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast({0} AS DOUBLE)))"""

WEATHER_CSV_IMPORT = f"""
WITH cut AS (
    SELECT line_id, regexp_extract(line_text, '{_CSV_RECORD_PATTERN}', {list(WEATHER_CSV_SCHEMA)}) AS fields,
        regexp_full_match(line_text, '{_CSV_RECORD_PATTERN}') AND len(string_split(line_text, '"')) % 2 = 1 AS well_formed
    FROM weather_lines WHERE line_text NOT IN ('', '{",".join(WEATHER_CSV_SCHEMA)}')
),
judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'bad_shape'
        WHEN site = '' THEN 'bad_site'
        WHEN {parse_strict_timestamp("valid_time")} IS NULL OR {parse_strict_timestamp("run_time")} IS NULL THEN 'bad_time'
        WHEN {format_each(_IS_NUMBER, RAW_VARIABLES, " AND ")} THEN 'ok'
        ELSE 'bad_number'
    END AS status
    FROM (SELECT line_id, well_formed, {format_each(_UNQUOTED_FIELD, WEATHER_CSV_SCHEMA)} FROM cut)
)
SELECT line_id, status, site, valid_time::TIMESTAMP AS valid_time, run_time::TIMESTAMP AS run_time,
    {format_each("try_cast(nullif({0}, 'NaN') AS DOUBLE) AS {0}", RAW_VARIABLES)}
FROM judged WHERE status = 'ok'
UNION ALL BY NAME
SELECT line_id, status FROM judged WHERE status <> 'ok'"""
