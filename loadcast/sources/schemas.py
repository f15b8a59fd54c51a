"""Schemas of the landed tables, as mappings from column name to Spark type. Schemas are never inferred."""

from collections.abc import Iterable, Mapping

from loadcast.functions.attributions import shap_columns
from loadcast.settings import BASELINES, MEASURE_COLUMNS, MODELS, RAW_VARIABLES

# Short and long column names used for each variable in grid files.
GRID_ALIASES = {
    "u10": ("u10", "u_wind_10m"),
    "v10": ("v10", "v_wind_10m"),
    "dewpoint_k": ("d2m", "dewpoint_2m"),
    "temp_k": ("t2m", "temperature_2m"),
    "surface_pressure_pa": ("sp", "surface_pressure"),
}

# Features with SHAP values in the published forecast archive.
PUBLISHED_FEATURES = (
    "hour",
    "weekday",
    "month",
    "is_august",
    "holiday",
    "lag_3",
    "lag_7",
    "lag_364",
    "temp_median",
    "hdd_median",
    "cdd_median",
    "humidity_rh_1",
)

TREE_NODES = (
    "array<struct<feature: string, threshold: double, categories: array<int>, missing_left: boolean, "
    "left_child: int, right_child: int, leaf_mw: double, cover: bigint, gain: double>>"
)


def double_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each column name to the ``double`` type."""
    return dict.fromkeys(names, "double")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


SCHEMAS = {
    "market_feed": {
        "msg_id": "bigint",
        "zone_id": "bigint",
        "kind": "string",
        "psr_type": "string",
        "ts": "timestamp_ltz",
        "mw": "double",
        "fetched_at": "timestamp_ltz",
    },
    "sites": {
        "site_id": "bigint",
        "zone_id": "bigint",
        "slot": "int",
        "site": "string",
        **double_columns(("lat", "lon")),
    },
    "weather_slices": {
        "slice_id": "bigint",
        "site_id": "bigint",
        "first_day": "date",
        "last_day": "date",
        "status": "string",
        "landed_at": "timestamp_ltz",
        "error_text": "string",
    },
    "weather_grid": {
        "slice_id": "bigint",
        "run_time": "timestamp_ntz",
        "step_hours": "int",
        "valid_time": "timestamp_ntz",
        **double_columns(("latitude", "longitude")),
        **double_columns(
            alias for aliases in GRID_ALIASES.values() for alias in aliases
        ),
    },
    "weather_runs": {
        "row_id": "bigint",
        "site_id": "bigint",
        "valid_time": "timestamp_ntz",
        "run_time": "timestamp_ntz",
        **double_columns(RAW_VARIABLES),
    },
    "weather_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "load_dataset": {
        "row_id": "bigint",
        "zone_id": "bigint",
        "ts": "timestamp_ntz",
        **double_columns(MEASURE_COLUMNS),
    },
    "model_trees": {
        "tree_id": "bigint",
        "zone_id": "bigint",
        "model": "string",
        "tree_no": "int",
        "nodes": TREE_NODES,
    },
    "model_predictions": {
        "row_id": "bigint",
        "zone_id": "bigint",
        "ts": "timestamp_ntz",
        **double_columns(("y_true", *MODELS, *BASELINES)),
    },
    "explained_forecasts": {
        "row_id": "bigint",
        "zone_id": "bigint",
        "origin": "timestamp_ntz",
        "ts": "timestamp_ntz",
        **double_columns(("forecast", *shap_columns(PUBLISHED_FEATURES))),
    },
    "explain_requests": {
        "request_id": "bigint",
        "zone_id": "bigint",
        "asked_at": "timestamp_ltz",
        "at_text": "string",
        "grain": "string",
        "top_n": "int",
    },
    "holidays": {"holiday_date": "date", "holiday_name": "string"},
}

# Schema of the archived weather history CSV files.
WEATHER_CSV_SCHEMA = {
    "site": "string",
    "valid_time": "timestamp_ntz",
    "run_time": "timestamp_ntz",
    **double_columns(RAW_VARIABLES),
}

# Schema of the modelling table as exported by the ingest job.
MODELLING_CSV_SCHEMA = {
    "zone_id": "bigint",
    "ts": "timestamp_ntz",
    "occurrence": "int",
    **double_columns(MEASURE_COLUMNS),
}
