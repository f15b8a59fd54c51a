"""DuckDB reference queries for the download reports."""

from loadcast.plans.weather_sql import WEATHER_HISTORY_UPDATE

_RESUME_POINTS = """
SELECT *, (overall_resume_day - resume_day)::INT AS days_behind FROM (
    SELECT site_id, max(run_time) AS last_run, coalesce(max(run_time)::DATE + 1, DATE '2023-01-01') AS resume_day,
        (SELECT coalesce(max(run_time)::DATE + 1, DATE '2023-01-01') FROM {history}) AS overall_resume_day
    FROM sites LEFT JOIN {history} USING (site_id) GROUP BY site_id
)"""

_WINDOWS = """
WITH days AS (
    SELECT site_id, resume_day,
        unnest(generate_series(resume_day, DATE '2025-04-09', INTERVAL 1 DAY))::DATE AS first_day
    FROM {points}
)
SELECT site_id, first_day, least(first_day + 3, DATE '2025-04-09') AS last_day,
    site || '_' || first_day || '_' || last_day AS label
FROM days JOIN sites USING (site_id)
WHERE (first_day - resume_day) % 3 = 0 OR first_day = DATE '2025-04-09'"""

RESUME_POINTS = _RESUME_POINTS.format(history="weather_runs")

SLICE_MANIFEST = _WINDOWS.format(points=f"({RESUME_POINTS})")

PLAN_NEXT_DOWNLOADS = f"""
WITH merged AS ({WEATHER_HISTORY_UPDATE}), points AS ({_RESUME_POINTS.format(history="merged")}), work AS (
    SELECT site_id, list(label ORDER BY first_day) AS labels FROM ({_WINDOWS.format(points="points")})
    ANTI JOIN (FROM weather_slices WHERE status = 'ok') USING (site_id, first_day, last_day) GROUP BY site_id
)
SELECT site_id, earlier.resume_day AS previous_resume_day, points.last_run, points.resume_day,
    points.overall_resume_day, coalesce(labels, []) AS to_fetch
FROM points JOIN ({RESUME_POINTS}) earlier USING (site_id) LEFT JOIN work USING (site_id)"""

MISSING_SLICES = f"""
SELECT site_id, first_day, last_day, count(slice_id) AS n_attempts,
    first(error_text ORDER BY landed_at DESC, slice_id DESC) AS last_error
FROM ({SLICE_MANIFEST}) LEFT JOIN weather_slices USING (site_id, first_day, last_day)
GROUP BY ALL HAVING count(*) FILTER (status = 'ok') = 0"""

SLICE_COMPLETENESS = """
WITH judged AS (
    SELECT *, (latitude, longitude, run_time, step_hours) AS combination,
        run_time = run_time::DATE AND step_hours BETWEEN 24 AND 119
            AND run_time::DATE BETWEEN first_day AND least(last_day, DATE '2025-04-08') AS requested
    FROM weather_grid JOIN weather_slices USING (slice_id)
)
SELECT slice_id, status, count(*) AS n_rows, count(DISTINCT (latitude, longitude)) AS n_cells,
    n_cells * 96 * greatest(least(last_day, DATE '2025-04-08') - first_day + 1, 0) AS n_expected,
    n_expected - count(DISTINCT combination) FILTER (requested) AS n_missing,
    count(DISTINCT combination) FILTER (NOT requested) AS n_unrequested
FROM judged GROUP BY slice_id, status, first_day, last_day"""

WEATHER_RUN_GAPS = """
WITH gaps AS (
    SELECT site_id, day + 1 AS gap_start, lead(day) OVER (PARTITION BY site_id ORDER BY day) - 1 AS gap_end
    FROM (SELECT DISTINCT site_id, run_time::DATE AS day FROM weather_runs)
)
SELECT *, (gap_end - gap_start + 1)::INT AS n_days, (
    SELECT count(*) FROM weather_slices s
    WHERE s.site_id = gaps.site_id AND status = 'failed' AND first_day <= gap_end AND last_day >= gap_start
) AS n_failed
FROM gaps WHERE gap_start <= gap_end"""
