"""Transformations for the market feed, which has six series per zone whose values may be redelivered or revised."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from operator import and_, or_
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    floor,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from loadcast.functions.numeric import finite_or_null
from loadcast.functions.times import to_wall_clock, utc_hour_start
from loadcast.operators.joins import join_large, prefilter_by_keys
from loadcast.operators.ordered import with_neighbours
from loadcast.operators.rows import dedupe_first
from loadcast.operators.sizing import reduce_range_partitioned
from loadcast.operators.timeseries import BLOCK_DAYS
from loadcast.settings import (
    HORIZON_DAYS,
    MARKET_COLUMNS,
    MARKET_HISTORY_START,
    MARKET_LOOKAHEAD_DAYS,
    MARKET_TIME_ZONE,
    STEP_MINUTES,
    TARGET,
    ZONE_KEYS,
)

# Maps each series to its feed kind and production type. B19 is onshore wind and B16 solar; load may have any type.
SERIES = {
    "actual_load": ("actual_load", None),
    "wind": ("generation", "B19"),
    "solar": ("generation", "B16"),
    "load_forecast": ("load_forecast", None),
    "wind_forecast": ("generation_forecast", "B19"),
    "solar_forecast": ("generation_forecast", "B16"),
}

ZONE_TIME_KEYS = ("zone_id", "ts")
# Put the highest-cardinality column first so that most sort comparisons are decided on it.
_SORT_KEY = ("ts", "zone_id")

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 1440 * _MICROS_PER_MINUTE


def is_series(name: str) -> Column:
    """Return whether a feed row belongs to the named series."""
    kind, psr_type = SERIES[name]
    matches_kind = col("kind") == kind
    return matches_kind & (col("psr_type") == psr_type) if psr_type else matches_kind


def series_name() -> Column:
    """Return the series name of a feed row, or null if it matches none of ``SERIES``."""
    return coalesce(*(when(is_series(name), name) for name in SERIES))


def in_market_range(now: datetime) -> Column:
    """Return whether ``ts`` falls between the start of the market history and the lookahead limit after ``now``."""
    start = datetime.combine(MARKET_HISTORY_START, time(), ZoneInfo(MARKET_TIME_ZONE))
    return (col("ts") >= lit(start)) & (
        col("ts") < lit(now + timedelta(days=MARKET_LOOKAHEAD_DAYS))
    )


def feed_validation_status(now: datetime) -> Column:
    """Return the reason a feed row fails validation, or ``ok`` if it is valid."""
    return (
        when(series_name().isNull(), "unknown_series")
        .when(~in_market_range(now), "out_of_range")
        .when(unix_micros("ts") % (STEP_MINUTES * _MICROS_PER_MINUTE) != 0, "off_grid")
        .when(finite_or_null("mw").isNull(), "no_value")
        .otherwise("ok")
    )


def filter_series_messages(
    feed: DataFrame, series: Sequence[str] = MARKET_COLUMNS
) -> DataFrame:
    """Filter the feed to the given series, adding a ``series`` column and nulling out non-finite ``mw`` values."""
    return feed.filter(reduce(or_, map(is_series, series))).select(
        "zone_id",
        series_name().alias("series"),
        "ts",
        finite_or_null("mw").alias("mw"),
        "fetched_at",
        "msg_id",
    )


def _latest_first_order() -> list[Column]:
    return [desc("fetched_at"), desc("msg_id")]


def current_values(messages: DataFrame) -> DataFrame:
    """Return the latest message per zone, series and timestamp, even if its value is null.

    Expects the output of :func:`filter_series_messages`. The result is range-partitioned by timestamp.
    """
    dedupe_keys = [*_SORT_KEY, "series"]
    return reduce_range_partitioned(
        messages,
        _SORT_KEY,
        lambda df: dedupe_first(df, dedupe_keys, _latest_first_order()),
    )


def classify_value_changes(
    before: DataFrame, after: DataFrame, merged_messages: DataFrame
) -> DataFrame:
    """Compare the :func:`current_values` ``before`` and ``after`` a merge, adding ``old_mw`` and ``outcome``.

    A value fetched before all ``merged_messages`` cannot have come from the merge, so only the others are looked up.
    """
    join_keys = ["ts", "zone_id", "series"]
    fetched_micros = unix_micros("fetched_at")
    is_older = fetched_micros < lit(
        merged_messages.agg(F.min(fetched_micros)).first()[0]
    )
    is_unaffected = coalesce(
        is_older & isnotnull("ts") & isnotnull("zone_id"), lit(False)
    )
    recent_df = after.filter(~is_unaffected)
    stored_columns = {"old_mw": col("mw"), "was_stored": lit(True)}
    previous_df = (
        prefilter_by_keys(before, recent_df.select("ts"))
        .withColumns(stored_columns)
        .select(*join_keys, *stored_columns)
    )
    comparison_df = join_large(recent_df, previous_df, join_keys, "left").unionByName(
        after.filter(is_unaffected).withColumns(stored_columns)
    )
    outcome = when(isnull("was_stored"), "inserted").when(
        equal_null("mw", "old_mw"), "unchanged"
    )
    return comparison_df.select(
        "zone_id",
        "series",
        "ts",
        "mw",
        "fetched_at",
        "old_mw",
        outcome.otherwise("updated").alias("outcome"),
    )


def scan_market_series(feed: DataFrame, series: str) -> DataFrame:
    """Extract the latest value of one series per zone and timestamp, in a column named after the series."""
    latest_df = dedupe_first(
        filter_series_messages(feed, [series]), _SORT_KEY, _latest_first_order()
    )
    return latest_df.select(*ZONE_TIME_KEYS, col("mw").alias(series))


def pivot_to_revisions(messages: DataFrame) -> DataFrame:
    """Pivot the output of :func:`filter_series_messages` to one revision struct column per series.

    Each row populates only the column for its own series. Newer revisions sort higher.
    """
    revision = struct("fetched_at", "msg_id", "mw")
    return messages.select(
        *ZONE_TIME_KEYS,
        *(when(col("series") == name, revision).alias(name) for name in SERIES),
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return one row per zone and timestamp with each series' latest revision, or null if it has none.

    A single aggregation selects the revisions and aligns the series, so the feed is shuffled once. It can be reapplied
    to merge the result with later :func:`pivot_to_revisions` output. The result is range-partitioned by timestamp.
    """
    latest_aggs = [F.max(name).alias(name) for name in SERIES]
    return reduce_range_partitioned(
        revisions,
        _SORT_KEY,
        lambda df: df.groupBy(*_SORT_KEY).agg(*latest_aggs),
        elements=4,
    )


def _series_value_if_present(name: str, *required_series: str) -> Column:
    """Return a series' value from :func:`latest_revisions`, or null unless all ``required_series`` have a revision."""
    return when(
        reduce(and_, map(isnotnull, (name, *required_series))), col(name)["mw"]
    ).alias(name)


def actual_columns() -> list[Column]:
    """Return the actual load, wind and solar columns. Wind requires a load revision; solar requires load and wind."""
    return [
        _series_value_if_present(TARGET),
        _series_value_if_present("wind", TARGET),
        _series_value_if_present("solar", TARGET, "wind"),
    ]


def forecast_columns() -> list[Column]:
    """Return the grid operator's forecast columns, populated only where the load forecast has a revision."""
    return [
        _series_value_if_present(name, "load_forecast")
        for name in ("load_forecast", "wind_forecast", "solar_forecast")
    ]


def join_market(latest_df: DataFrame) -> DataFrame:
    """Build the market table from :func:`latest_revisions`, keeping rows with an actual or forecast load revision.

    The series are already aligned, so their five outer joins reduce to row-level conditions.
    """
    has_load = isnotnull(TARGET) | isnotnull("load_forecast")
    return latest_df.filter(has_load).select(
        *ZONE_TIME_KEYS, *actual_columns(), *forecast_columns()
    )


def with_occurrence(df: DataFrame, local_ts_col: str) -> DataFrame:
    """Add ``occurrence``, numbering a zone's instants that share a wall-clock time. 2 marks the repeated DST hour."""
    return df.withColumn(
        "occurrence",
        row_number().over(Window.partitionBy("zone_id", local_ts_col).orderBy("ts")),
    )


def wall_clock_messages(feed: DataFrame, series: str = TARGET) -> DataFrame:
    """Return one series' messages with ``ts`` converted to wall-clock time and the original kept as ``instant``."""
    messages = (
        filter_series_messages(feed, [series])
        .drop("series")
        .withColumnsRenamed({"ts": "instant", "mw": series})
    )
    return messages.withColumn("ts", to_wall_clock("instant"))


def current_wall_clock_load(messages: DataFrame) -> DataFrame:
    """Deduplicate :func:`wall_clock_messages` by zone and ``ts``, keeping the earliest instant's latest message."""
    return dedupe_first(messages, _SORT_KEY, ["instant", *_latest_first_order()])


def wall_clock_load(feed: DataFrame, series: str = TARGET) -> DataFrame:
    """Return one value of a series, actual load by default, per zone and wall-clock ``ts``."""
    return current_wall_clock_load(wall_clock_messages(feed, series)).select(
        *ZONE_TIME_KEYS, series
    )


def find_load_gaps(load: DataFrame, longer_than_minutes: int = 60) -> DataFrame:
    """Find consecutive non-null load readings that are too far apart. The default covers any reporting interval."""
    non_null_df = load.filter(isnotnull(TARGET))
    block = floor(unix_micros("ts") / (BLOCK_DAYS * _MICROS_PER_DAY))
    before = {"last_before": col("ts"), "load_before": col(TARGET)}
    paired_df = with_neighbours(non_null_df, ZONE_KEYS, "ts", block, before)
    gap_micros = unix_micros("ts") - unix_micros("last_before")
    return paired_df.filter(
        gap_micros > longer_than_minutes * _MICROS_PER_MINUTE
    ).select(
        "zone_id",
        "last_before",
        col("ts").alias("first_after"),
        floor(gap_micros / _MICROS_PER_MINUTE).alias("gap_minutes"),
        "load_before",
        col(TARGET).alias("load_after"),
    )


def hourly_load(load_values: DataFrame) -> DataFrame:
    """Compute mean and peak load per zone and UTC hour from the :func:`current_values` of actual load."""
    return load_values.groupBy("zone_id", utc_hour_start("ts").alias("hour_start")).agg(
        count("mw").alias("n_known"),
        avg("mw").alias("mean_load"),
        F.max("mw").alias("peak_load"),
    )


def compute_feed_freshness(messages: DataFrame) -> DataFrame:
    """Compute freshness metrics per zone and series, including how many rows arrived too late for a forecast to use."""
    is_late = (
        unix_micros("fetched_at") - unix_micros("ts") > HORIZON_DAYS * _MICROS_PER_DAY
    )
    return messages.groupBy("zone_id", "series").agg(
        count("*").alias("n_rows"),
        F.max(when(isnotnull("mw"), col("ts"))).alias("last_observed"),
        F.max("fetched_at").alias("last_fetch"),
        count_if(is_late).alias("n_late"),
    )
