"""Dates, time windows and column names shared across jobs."""

import os
from datetime import UTC, date, datetime

MARKET_TIME_ZONE = "Europe/Rome"

MARKET_HISTORY_START = date(2021, 1, 1)
WEATHER_HISTORY_START = date(2023, 1, 1)
TRAINING_START = date(2023, 1, 1)
BACKTEST_START = date(2025, 1, 1)

STEP_MINUTES = 15
HOLDOUT_DAYS = 7
HORIZON_DAYS = 3
MARKET_LOOKAHEAD_DAYS = 5

# Inclusive range of lead times, in hours, for which a weather forecast is usable.
MIN_LEAD_HOURS = 24
MAX_LEAD_HOURS = 119

# Merge targets are partitioned by "month", "week" or "day". Within a partition, a small merge rewrites only
# the merge units it changes. A unit is one day of one hash bucket of zones or sites.
STORAGE_PERIOD = "month"
STORAGE_BUCKETS = 64

ZONE_KEYS = ("zone_id",)
SITE_KEYS = ("site_id",)
TARGET = "actual_load"

MARKET_COLUMNS = (
    "actual_load",
    "wind",
    "solar",
    "load_forecast",
    "wind_forecast",
    "solar_forecast",
)

RAW_VARIABLES = ("u10", "v10", "dewpoint_k", "temp_k", "surface_pressure_pa")
DERIVED_VARIABLES = ("wind_speed", "wind_deg", "humidity_rh")
WEATHER_VARIABLES = RAW_VARIABLES + DERIVED_VARIABLES

# A slot is a site's column index in wide tables. Slot 3 is excluded from the zone temperature.
SLOTS = tuple(range(1, 10))
EXCLUDED_SLOT = 3

WEATHER_COLUMNS = tuple(
    f"{variable}_{slot}" for variable in WEATHER_VARIABLES for slot in SLOTS
)
MEASURE_COLUMNS = MARKET_COLUMNS + WEATHER_COLUMNS

MEDIAN_GBT, SQUARED_GBT, FOREST = MODELS = ("median_gbt", "squared_gbt", "forest")
# Candidates for per-zone model selection; ties go to the first.
CANDIDATE_MODELS = (SQUARED_GBT, FOREST)
BASELINES = ("load_forecast", "lag_364")

SHAP_SUFFIX = "_shap"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_env_timestamp(name: str) -> datetime | None:
    return parse_timestamp(os.environ[name]) if os.environ.get(name) else None


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return ``now``, falling back to ``LOADCAST_NOW`` (lets a scheduler replay a past run), then the current time."""
    return now or _get_env_timestamp("LOADCAST_NOW") or datetime.now(UTC)


def resolve_last_refresh_time(last_refresh: datetime | None = None) -> datetime | None:
    """Return ``last_refresh``, falling back to ``LOADCAST_LAST_REFRESH``, or None if neither is set."""
    return last_refresh or _get_env_timestamp("LOADCAST_LAST_REFRESH")
