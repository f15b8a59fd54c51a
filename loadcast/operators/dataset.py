"""Build the modelling table, interpolate missing values and split each zone's rows at its forecast origin."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, when

from loadcast.functions.numeric import finite_columns
from loadcast.functions.times import days_interval, midnight_literal, to_wall_clock
from loadcast.operators.joins import attach, join_range_partitioned, join_large
from loadcast.operators.market import with_occurrence
from loadcast.operators.rows import dedupe_first, dedupe_by_min_id
from loadcast.operators.sizing import reduce_range_partitioned
from loadcast.operators.spline import interpolate_cubic
from loadcast.settings import (
    BACKTEST_START,
    HOLDOUT_DAYS,
    HORIZON_DAYS,
    MARKET_COLUMNS,
    MARKET_HISTORY_START,
    MEASURE_COLUMNS,
    TARGET,
    ZONE_KEYS,
)
from loadcast.sources.workspace import materialize

TRAIN = "train"
HOLDOUT = "holdout"
HORIZON = "horizon"
UNUSED = "unused"
TEST = "test"

# The grid operator's load forecast is a benchmark, so its missing values are not interpolated.
REPAIRED_COLUMNS = tuple(name for name in MARKET_COLUMNS if name != "load_forecast")


def clean_observations(
    dataset: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by zone and timestamp, keeping the first row in file order, and null out non-finite measures.

    ``keep`` lists additional columns to retain.
    """
    columns = ["zone_id", "ts", *keep, *measures]
    selected_df = dataset.select(*dict.fromkeys(["row_id", *columns]))
    dedupe_keys = ["ts", "zone_id"]

    def deduplicate(df: DataFrame) -> DataFrame:
        is_narrow = len(measures) <= len(MARKET_COLUMNS)
        return (
            dedupe_by_min_id(df, dedupe_keys, "row_id")
            if is_narrow
            else dedupe_first(df, dedupe_keys, ["row_id"])
        )

    deduped_df = (
        reduce_range_partitioned(selected_df, ["zone_id", "ts"], deduplicate)
        if len(measures) > 1
        else deduplicate(selected_df)
    )
    return deduped_df.select(*columns).withColumns(finite_columns(measures))


def first_missing_target_time(target: str = TARGET) -> Column:
    """Return an aggregate for the forecast origin: the earliest timestamp in the market history with a null target."""
    return F.min(
        when(
            isnull(target) & (col("ts") >= midnight_literal(MARKET_HISTORY_START)),
            col("ts"),
        )
    )


def last_known_target_time(target: str = TARGET) -> Column:
    """Return an aggregate for the latest timestamp with a non-null target."""
    return F.max(when(isnotnull(target), col("ts")))


def compute_forecast_origins(
    df: DataFrame, target: str = TARGET, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Compute each series' ``origin``, where its forecast starts. It is null if the target is never missing."""
    return df.groupBy(*keys).agg(first_missing_target_time(target).alias("origin"))


def find_known_origins(dataset: DataFrame) -> DataFrame:
    """Return the non-null :func:`compute_forecast_origins` of a modelling table's :func:`clean_observations`.

    An origin cannot precede its zone's earliest row with missing load, so only rows from then on are deduplicated.
    """
    load_df = dataset.select("row_id", *ZONE_KEYS, "ts", TARGET)
    lower_bounds_df = compute_forecast_origins(
        load_df.withColumns(finite_columns([TARGET]))
    )
    candidates_df = attach(load_df, lower_bounds_df, ZONE_KEYS).filter(
        col("ts") >= col("origin")
    )
    return compute_forecast_origins(clean_observations(candidates_df, [TARGET])).filter(
        isnotnull("origin")
    )


def last_observed(
    df: DataFrame, target: str = TARGET, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Return each series' latest timestamp with a non-null target."""
    return df.groupBy(*keys).agg(last_known_target_time(target).alias("last_observed"))


def in_holdout(holdout_days: int = HOLDOUT_DAYS) -> Column:
    """Return whether ``ts`` falls within the ``holdout_days`` before ``origin``."""
    return (col("ts") >= col("origin") - days_interval(holdout_days)) & (
        col("ts") < col("origin")
    )


def in_horizon(
    horizon_days: int = HORIZON_DAYS, include_origin: bool = False
) -> Column:
    """Return whether ``ts`` falls within the ``horizon_days`` after ``origin``, excluding the origin by default."""
    after_start = (
        col("ts") >= col("origin") if include_origin else col("ts") > col("origin")
    )
    return after_start & (col("ts") < col("origin") + days_interval(horizon_days))


def filter_holdout_rows(
    df: DataFrame,
    origins: DataFrame,
    holdout_days: int = HOLDOUT_DAYS,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Return the rows in each series' holdout period, which is used to compare models."""
    return attach(df, origins, keys).filter(in_holdout(holdout_days))


def filter_horizon_rows(
    df: DataFrame,
    origins: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    include_origin: bool = False,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Return the rows in each series' forecast horizon."""
    return attach(df, origins, keys).filter(in_horizon(horizon_days, include_origin))


def assign_split(
    holdout_days: int = HOLDOUT_DAYS,
    horizon_days: int = HORIZON_DAYS,
    include_origin: bool = False,
) -> Column:
    """Label a row as train, holdout, horizon or unused based on its timestamp relative to ``origin``."""
    return (
        when(col("ts") < col("origin") - days_interval(holdout_days), TRAIN)
        .when(in_holdout(holdout_days), HOLDOUT)
        .when(in_horizon(horizon_days, include_origin), HORIZON)
        .otherwise(UNUSED)
    )


def split_holdout(
    df: DataFrame,
    origins: DataFrame,
    split: Column | None = None,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Add each series' ``origin`` and each row's ``split``, which defaults to :func:`assign_split`."""
    return attach(df, origins, keys, "left").withColumn(
        "split", assign_split() if split is None else split
    )


def split_backtest(
    df: DataFrame,
    origins: DataFrame,
    cutoff: date = BACKTEST_START,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Add ``split``: train before ``cutoff`` and test from ``cutoff`` up to the origin. Other rows are dropped."""
    split = when(col("ts") < midnight_literal(cutoff), TRAIN).when(
        col("ts") < col("origin"), TEST
    )
    return (
        attach(df, origins, keys, "left")
        .withColumn("split", split)
        .filter(isnotnull("split"))
    )


def repair_history(
    df: DataFrame,
    order: Sequence[str] = ("ts",),
    cols: Sequence[str] = REPAIRED_COLUMNS,
    target: str = TARGET,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Interpolate missing values with cubic splines up to each series' last non-null target.

    Later rows are returned unchanged and are not used to fit the splines.
    """
    joined_df = attach(df, last_observed(df, target, keys), keys, "left")
    history_df = joined_df.filter("ts <= last_observed").select(*df.columns)
    future_df = joined_df.filter("(ts <= last_observed) is not true").select(
        *df.columns
    )
    return interpolate_cubic(history_df, cols, keys, order).unionByName(future_df)


def join_weather(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join market data onto the weather rows by zone and wall-clock time.

    A wall-clock time shared by two instants produces two rows, distinguished by ``occurrence``.
    """
    numbered_df = with_occurrence(
        market.withColumn("local_ts", to_wall_clock("ts")), "local_ts"
    )
    local_market_df = numbered_df.drop("ts").withColumnRenamed("local_ts", "ts")
    return join_large(weather, local_market_df, ["ts", "zone_id"], "left").fillna(
        {"occurrence": 1}
    )


def build_modelling_table(market: DataFrame, weather: DataFrame) -> DataFrame:
    """Join market and weather data and interpolate missing market values.

    The 72 weather columns are joined last so that interpolation only shuffles the market columns.
    """
    narrow_df = materialize(join_weather(market, weather.select("zone_id", "ts")))
    repaired_df = materialize(repair_history(narrow_df, order=("ts", "occurrence")))
    return join_range_partitioned(weather, repaired_df, ["zone_id", "ts"]).select(
        "zone_id", "ts", "occurrence", *MEASURE_COLUMNS
    )


def trim_to_first_load(table: DataFrame) -> DataFrame:
    """Prepare the output of :func:`build_modelling_table` for the forecast job, dropping the repeated DST hour.

    Weather data may start before load data. Those rows are dropped, or the first would be mistaken for the origin.
    """
    deduped_df = table.filter("occurrence = 1").withColumnRenamed(
        "occurrence", "row_id"
    )
    first_load_df = (
        deduped_df.filter(isnotnull(TARGET))
        .groupBy(*ZONE_KEYS)
        .agg(F.min("ts").alias("first_load"))
    )
    return (
        attach(deduped_df, first_load_df, ZONE_KEYS)
        .filter("ts >= first_load")
        .drop("first_load")
    )
