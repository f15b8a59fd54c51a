"""DuckDB SQL equivalents of the weather grid jobs."""

from loadcast.plans.common_sql import (
    BBOX_FILTER,
    LANDED_GRID,
    REQUESTED_GRID,
    RAW_VARIABLES_SQL,
)


def _nearest_coordinate(relation: str, key: str, axis: str, anchor: str) -> str:
    """Build a subquery for the ``axis`` coordinate nearest to the mean ``anchor`` per key. Ties go to the larger."""
    return f"""(
        SELECT {key}, first({axis} ORDER BY distance, {axis} DESC) AS {axis} FROM (
            SELECT *, abs({axis} - avg(anchor) OVER (PARTITION BY {key})) AS distance
            FROM (SELECT DISTINCT {key}, {axis}, {anchor} AS anchor FROM {relation})
        ) GROUP BY {key}
    )"""


WEATHER_SLICE_DECODE = f"""
SELECT slice_id, run_time, step_hours, slice_site AS site_id, valid_time, latitude, longitude, {RAW_VARIABLES_SQL}
FROM {LANDED_GRID}
JOIN {_nearest_coordinate("weather_grid", "slice_id", "latitude", "latitude")} USING (slice_id, latitude)
JOIN {_nearest_coordinate("weather_grid", "slice_id", "longitude", "longitude")} USING (slice_id, longitude)"""

WEATHER_GRID_SCAN = f"""
SELECT run_time, step_hours, latitude, longitude, slice_id, valid_time, {RAW_VARIABLES_SQL}
FROM {REQUESTED_GRID} WHERE run_time BETWEEN DATE '2023-01-01' AND DATE '2025-04-09'
QUALIFY slice_id = min(slice_id) OVER (PARTITION BY run_time, step_hours, latitude, longitude)"""

GRID_IN_BBOX = f"""
SELECT site_id, latitude, longitude, count(*) AS n_rows, count(DISTINCT run_time) AS n_runs
FROM sites JOIN weather_grid ON {BBOX_FILTER} GROUP BY ALL"""

NEAREST_GRID_POINT = f"""
WITH boxes AS (SELECT * FROM ({GRID_IN_BBOX}) JOIN sites USING (site_id))
SELECT site_id, (SELECT count(*) FROM boxes WHERE boxes.site_id = sites.site_id) AS n_cells,
    a.latitude AS centre_latitude, b.longitude AS centre_longitude,
    c.latitude AS site_latitude, d.longitude AS site_longitude
FROM sites
LEFT JOIN {_nearest_coordinate("boxes", "site_id", "latitude", "latitude")} a USING (site_id)
LEFT JOIN {_nearest_coordinate("boxes", "site_id", "longitude", "longitude")} b USING (site_id)
LEFT JOIN {_nearest_coordinate("boxes", "site_id", "latitude", "lat")} c USING (site_id)
LEFT JOIN {_nearest_coordinate("boxes", "site_id", "longitude", "lon")} d USING (site_id)"""

SITE_WEATHER_FROM_GRID = f"""
WITH usable AS (SELECT * REPLACE (run_time + to_hours(step_hours) AS valid_time) FROM {REQUESTED_GRID}),
chosen AS (
    SELECT site_id, latitude, longitude FROM sites JOIN (SELECT DISTINCT latitude, longitude FROM usable) ON {BBOX_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY site_id ORDER BY pow(latitude - lat, 2) + pow(longitude - lon, 2), latitude DESC, longitude DESC
    ) = 1
)
SELECT site_id, valid_time, run_time, latitude, longitude, {RAW_VARIABLES_SQL}
FROM chosen JOIN usable USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY site_id, valid_time ORDER BY run_time DESC, slice_id) = 1"""
