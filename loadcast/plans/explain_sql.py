"""DuckDB SQL equivalents of the forecast explanation jobs."""

from loadcast.plans.common_sql import (
    CURRENT_FORECAST,
    SHAP_COLUMNS,
    format_each,
    parse_strict_timestamp,
)
from loadcast.sources.schemas import PUBLISHED_FEATURES

_BUCKET_AGGREGATES = (
    f"sum(forecast) AS forecast, {format_each('avg({0}) AS {0}', SHAP_COLUMNS)}"
)
_BUCKET = """CASE grain
    WHEN 'quarter_hour' THEN ts WHEN 'hourly' THEN date_trunc('hour', ts) WHEN 'daily' THEN ts::DATE
END"""
_UNNEST_ATTRIBUTIONS = f"unnest({list(PUBLISHED_FEATURES)}) AS feature, unnest([{', '.join(SHAP_COLUMNS)}]) AS shap"
_ATTRIBUTIONS = f"(SELECT * FROM (SELECT zone_id, ts, {_UNNEST_ATTRIBUTIONS} FROM {CURRENT_FORECAST}) WHERE shap IS NOT NULL)"
_PARSED_REQUESTS = f"""(
    SELECT DISTINCT request_id, zone_id, grain, top_n, {parse_strict_timestamp("at_text")} AS ts FROM explain_requests
)"""

BUCKETED_REQUESTS = f"(SELECT *, {_BUCKET} AS bucket FROM {_PARSED_REQUESTS})"

FORECAST_BUCKETS = f"""(
    SELECT zone_id, grain, bucket, n_rows, forecast,
        coalesce(map_from_entries(list((feature, shap)) FILTER (shap IS NOT NULL)), map()) AS shap_map,
        coalesce(list(feature ORDER BY shap DESC, feature) FILTER (shap IS NOT NULL), []) AS largest,
        coalesce(list(shap ORDER BY shap DESC) FILTER (shap IS NOT NULL), []) AS largest_values,
        coalesce(list(feature ORDER BY shap, feature) FILTER (shap IS NOT NULL), []) AS smallest,
        coalesce(list(shap ORDER BY shap) FILTER (shap IS NOT NULL), []) AS smallest_values
    FROM (
        SELECT zone_id, grain, bucket, n_rows, forecast, {_UNNEST_ATTRIBUTIONS} FROM (
            SELECT zone_id, grain, {_BUCKET} AS bucket, count(*) AS n_rows, {_BUCKET_AGGREGATES}
            FROM (SELECT *, unnest(['quarter_hour', 'hourly', 'daily']) AS grain FROM {CURRENT_FORECAST}) GROUP BY ALL
        )
    ) GROUP BY ALL
)"""

EXPLAIN_FORECAST = f"""
SELECT request_id, zone_id,
    CASE WHEN bucket IS NULL THEN 'bad_request' WHEN n_rows IS NULL THEN 'not_found' ELSE 'ok' END AS status, forecast,
    largest[:n] AS top_positive, largest_values[:n] AS positive_values,
    smallest[:n] AS top_negative, smallest_values[:n] AS negative_values
FROM (
    SELECT request_id, zone_id, grain, coalesce(top_n, 0) AS n, CASE WHEN n BETWEEN 0 AND 12 THEN bucket END AS bucket
    FROM {BUCKETED_REQUESTS}
) LEFT JOIN {FORECAST_BUCKETS} USING (zone_id, grain, bucket)"""

EXPLAIN_INSTANT = f"SELECT request_id, found.* FROM {_PARSED_REQUESTS} JOIN {CURRENT_FORECAST} found USING (zone_id, ts)"

EXPLAIN_AUTO_GRAIN = f"""
WITH inferred AS (
    SELECT request_id, zone_id, ts,
        CASE WHEN minute(ts) > 0 THEN 'quarter_hour' WHEN hour(ts) > 0 THEN 'hourly' ELSE 'daily' END AS grain
    FROM {_PARSED_REQUESTS} WHERE ts IS NOT NULL
)
SELECT request_id, ts AS at_time, grain AS inferred_grain, coalesce(n_rows, 0) AS n_rows, forecast,
    coalesce(shap_map, map()) AS shap
FROM (SELECT *, {_BUCKET} AS bucket FROM inferred) LEFT JOIN {FORECAST_BUCKETS} USING (zone_id, grain, bucket)"""

EXPLAIN_HOURLY = f"""
SELECT zone_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_rows, {_BUCKET_AGGREGATES} FROM {CURRENT_FORECAST} GROUP BY ALL"""

EXPLAIN_DAILY = f"""
SELECT zone_id, ts::DATE AS forecast_date, count(*) AS n_rows, count(DISTINCT origin) AS n_issues, {_BUCKET_AGGREGATES}
FROM {CURRENT_FORECAST} GROUP BY ALL"""

TOP_DRIVERS = f"""
SELECT zone_id, ts, side, row_number() OVER (PARTITION BY zone_id, ts, side ORDER BY sort_value, feature)::INT AS place,
    feature, shap
FROM (SELECT *, unnest(['positive', 'negative']) AS side, unnest([-shap, shap]) AS sort_value FROM {_ATTRIBUTIONS})
QUALIFY place <= 5"""

GLOBAL_DRIVER_RANKING = f"""
SELECT *, mean_abs_shap / nullif(sum(mean_abs_shap) OVER (PARTITION BY zone_id), 0) AS share,
    row_number() OVER (PARTITION BY zone_id ORDER BY round(mean_abs_shap, 9) DESC, feature)::INT AS place
FROM (
    SELECT zone_id, feature, count(*) AS n_values, avg(abs(shap)) AS mean_abs_shap FROM {_ATTRIBUTIONS} GROUP BY ALL
)"""

EXPLANATION_RECORDS = f"""
SELECT zone_id, grain, bucket, forecast, format('{{:,.2f}}', forecast) AS forecast_text, shap_map AS shap,
    array_to_string(largest[:5], ', ') AS top_positive, array_to_string(smallest[:5], ', ') AS top_negative
FROM {FORECAST_BUCKETS}"""
