"""Feature engineering shared by all models."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
)

from loadcast.functions.numeric import finite_columns, row_median
from loadcast.functions.times import time_of_day
from loadcast.functions.weather import (
    COOLING_BASE,
    HEATING_BASE,
    ZERO_CELSIUS_K,
    cooling_degrees,
    heating_degrees,
)
from loadcast.operators.calendars import (
    adjacent_holiday_columns,
    with_bridge_days,
    with_calendar_features,
    with_holiday_flag,
    with_holiday_lag,
    apply_holiday_overrides,
)
from loadcast.operators.dataset import (
    HORIZON,
    UNUSED,
    find_known_origins,
    clean_observations,
    split_holdout,
)
from loadcast.operators.joins import attach, join_narrow
from loadcast.operators.ordered import MAX_GROUP_ROWS
from loadcast.operators.rows import keep_first_with_ties
from loadcast.operators.sizing import (
    round_up_to_core_multiple,
    repartition_by_keys,
    estimate_task_count,
)
from loadcast.operators.timeseries import (
    LAG_DAYS,
    filter_history,
    lag_columns,
    day_offset_window,
)
from loadcast.settings import (
    MEASURE_COLUMNS,
    SLOTS,
    TARGET,
    TRAINING_START,
    EXCLUDED_SLOT,
    WEATHER_COLUMNS,
    ZONE_KEYS,
)
from loadcast.sources.workspace import materialize

_SITE_TEMPERATURES = {
    str(slot): f"temp_k_{slot}" for slot in SLOTS if slot != EXCLUDED_SLOT
}
_TEMPERATURES = {**_SITE_TEMPERATURES, "median": "temp_median"}
_ROW_KEYS = ["row_id", "ts", "zone_id"]

LAGS = ("lag_3", "lag_7", "lag_364")
HDD_COLUMNS = tuple(f"hdd_{suffix}" for suffix in _TEMPERATURES)
CDD_COLUMNS = tuple(f"cdd_{suffix}" for suffix in _TEMPERATURES)
CALENDAR_COLUMNS = ("hour", "weekday", "month", "is_august", "is_december", "holiday")

# Number of zero-based codes for each categorical feature, fixed across all splits.
CATEGORY_CARDINALITIES = {
    "hour": 24,
    "weekday": 7,
    "month": 12,
    "is_august": 2,
    "holiday": 3,
}
WEATHER_FEATURES = (*WEATHER_COLUMNS, "temp_median", *HDD_COLUMNS, *CDD_COLUMNS)
NUMERIC_FEATURES = (*WEATHER_COLUMNS, *LAGS, "temp_median", *HDD_COLUMNS, *CDD_COLUMNS)
FEATURES = (*CATEGORY_CARDINALITIES, *NUMERIC_FEATURES)


def add_degree_days(
    df: DataFrame,
    temperatures: Mapping[str, str],
    heating_base: float = HEATING_BASE,
    cooling_base: float = COOLING_BASE,
    offset: float = ZERO_CELSIUS_K,
) -> DataFrame:
    """Add ``hdd_<suffix>`` and ``cdd_<suffix>`` for each temperature column, subtracting ``offset`` to get Celsius."""
    celsius = {suffix: col(name) - offset for suffix, name in temperatures.items()}
    return df.withColumns(
        {
            f"hdd_{suffix}": heating_degrees(value, heating_base)
            for suffix, value in celsius.items()
        }
        | {
            f"cdd_{suffix}": cooling_degrees(value, cooling_base)
            for suffix, value in celsius.items()
        }
    )


def _filter_lag_history(load: DataFrame, start: date) -> DataFrame:
    return filter_history(load, start - timedelta(days=max(LAG_DAYS)))


def build_lag_features(
    load: DataFrame, holidays: DataFrame, start: date, first_by: str | None = None
) -> DataFrame:
    """Return the observations from ``start`` onwards with holiday codes and load lags.

    Earlier rows are only used to compute lags and bridge days. If ``first_by`` is set, the input may contain duplicate
    timestamps, and only the rows with the lowest value in that column are used for each.
    """
    history_df = with_holiday_flag(_filter_lag_history(load, start), holidays)
    is_first = (
        col(first_by) == F.min(first_by).over(day_offset_window(0))
        if first_by
        else lit(True)
    )
    lagged_df = history_df.withColumns(
        adjacent_holiday_columns()
        | lag_columns(first_by=first_by)
        | {"_is_first": is_first}
    )
    recent_df = filter_history(lagged_df, start).filter("_is_first").drop("_is_first")
    return with_holiday_lag(apply_holiday_overrides(with_bridge_days(recent_df)))


def build_weather_features(dataset: DataFrame) -> DataFrame:
    """Null out non-finite measures and compute all ``WEATHER_FEATURES`` for a modelling table, keeping duplicates."""
    cleaned_df = dataset.dropna(subset=_ROW_KEYS).withColumns(
        finite_columns(MEASURE_COLUMNS)
    )
    return add_degree_days(
        cleaned_df.withColumn(
            "temp_median", row_median(list(_SITE_TEMPERATURES.values()))
        ),
        _TEMPERATURES,
    )


def build_features(
    dataset: DataFrame, holidays: DataFrame, start: date = TRAINING_START
) -> DataFrame:
    """Build the feature table from ``start`` onwards: the first row per zone and timestamp, one column per feature.

    Deduplication and lags are computed on load alone, so the other measures are shuffled only once, for the join.
    """
    lagged_df = build_lag_features(
        clean_observations(dataset, [TARGET], keep=["row_id"]), holidays, start
    )
    joined_df = join_narrow(
        filter_history(dataset, start),
        lagged_df.select(*_ROW_KEYS, "holiday", *LAGS),
        _ROW_KEYS,
    )
    return with_calendar_features(build_weather_features(joined_df)).select(
        "zone_id",
        "ts",
        *CALENDAR_COLUMNS,
        *LAGS,
        "temp_median",
        *HDD_COLUMNS,
        *CDD_COLUMNS,
        *MEASURE_COLUMNS,
    )


def build_feature_subset(
    dataset: DataFrame,
    holidays: DataFrame,
    columns: Sequence[str],
    start: date = TRAINING_START,
) -> DataFrame:
    """Build the same rows as :func:`build_features` with only zone, timestamp, load and the given ``columns``.

    The columns are carried through deduplication and lag computation, which takes one shuffle and no join. A zone too
    large for one task may be skewed by a heavily duplicated timestamp, so in that case duplicates are dropped first,
    in a separate shuffle.
    """
    columns = list(dict.fromkeys([TARGET, *columns]))
    history_df = _filter_lag_history(dataset, start)
    selected_df = build_weather_features(history_df).select(
        *_ROW_KEYS, *(c for c in columns if c not in (*CALENDAR_COLUMNS, *LAGS))
    )
    n_rows, max_zone_rows = (
        history_df.groupBy(*ZONE_KEYS)
        .count()
        .agg(F.sum("count"), F.max("count"))
        .fillna(0)
        .first()
    )
    tasks = round_up_to_core_multiple(
        selected_df, estimate_task_count(selected_df, n_rows, len(columns))
    )
    if max_zone_rows <= MAX_GROUP_ROWS:
        # Partitioning by zone compresses better and lets later per-zone aggregations run mostly map-side.
        partitioned_df = repartition_by_keys(selected_df, ZONE_KEYS, tasks)
    else:
        partitioned_df = repartition_by_keys(
            keep_first_with_ties(selected_df, ["ts", *ZONE_KEYS], "row_id"),
            [*ZONE_KEYS, time_of_day("ts")],
            tasks,
        )
    return with_calendar_features(
        build_lag_features(partitioned_df, holidays, start, "row_id")
    ).select("zone_id", "ts", *columns)


def build_split_features(dataset: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the train, holdout and horizon feature rows, with ``origin`` and ``split`` columns."""
    return split_holdout(
        build_features(dataset, holidays), find_known_origins(dataset)
    ).filter(col("split") != UNUSED)


def to_numeric_array(cols: Sequence[str], fill: float = 0.0) -> Column:
    """Pack numeric columns into an array, replacing nulls with ``fill``. This keeps query plans small for wide data."""
    return expr(
        f"array({', '.join(f'coalesce(`{name}`, double({fill!r}))' for name in cols)})"
    )


def coded_features(names: Sequence[str]) -> Column:
    """Encode features as an array of doubles, using fixed codes for categorical features and preserving nulls."""
    codes = ("month - 1" if name == "month" else f"`{name}`" for name in names)
    return expr(f"array({', '.join(f'double({code})' for code in codes)})")


def compute_column_moments(
    df: DataFrame, values: Column, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Compute the element-wise ``means`` and sample standard ``deviations`` of an array column per series.

    The standard deviation is null for elements that are constant within a series.
    """
    is_non_constant = F.min("value") < F.max("value")
    column_stats_df = (
        df.select(*keys, posexplode(values).alias("position", "value"))
        .groupBy(*keys, "position")
        .agg(
            avg("value").alias("mean"),
            when(is_non_constant, stddev_samp("value")).alias("deviation"),
        )
    )
    moments = sort_array(collect_list(struct("position", "mean", "deviation")))
    return column_stats_df.groupBy(*keys).agg(
        moments["mean"].alias("means"), moments["deviation"].alias("deviations")
    )


def compute_zscores(
    train: DataFrame, cols: Sequence[str], keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Standardise ``cols`` within each series, returning the keys, timestamp and a ``scores`` array.

    Null inputs are treated as 0. A column that is constant within a series has null scores.
    """
    values_df = materialize(
        train.select(*keys, "ts", to_numeric_array(cols).alias("values"))
    )
    scores = transform(
        "values",
        lambda value, i: try_divide(value - col("means")[i], col("deviations")[i]),
    )
    moments_df = compute_column_moments(values_df, col("values"), keys)
    tasks = estimate_task_count(values_df, elements=len(cols))
    return attach(values_df, moments_df, keys, tasks=tasks).select(
        *keys, "ts", scores.alias("scores")
    )


def build_feature_matrix(features: DataFrame, selection: DataFrame) -> DataFrame:
    """Return each used row's ``label`` and an array of the encoded features selected for its zone, in name order."""
    names = sorted(FEATURES)
    sorted_selection = sort_array(collect_list(struct("feature", "selected")))
    masks_df = selection.groupBy(*ZONE_KEYS).agg(
        sorted_selection["selected"].alias("mask")
    )
    return attach(features.filter(col("split") != UNUSED), masks_df, ZONE_KEYS).select(
        "zone_id",
        "ts",
        "split",
        when(col("split") != HORIZON, col(TARGET)).alias("label"),
        F.filter(
            coded_features(names), lambda _, position: col("mask")[position]
        ).alias("features"),
    )
