"""Lags, resampling, gap filling and rolling statistics. The wall-clock ``ts`` must be unique within each series."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    try_divide,
    when,
)

from loadcast.functions.times import (
    epoch_day,
    days_interval,
    midnight_literal,
    step_index,
    step_start,
    time_block_index,
    time_of_day,
)
from loadcast.operators.joins import attach, join_large
from loadcast.operators.ordered import with_neighbours, with_row_number
from loadcast.operators.sizing import estimate_task_count
from loadcast.settings import STEP_MINUTES, TARGET, ZONE_KEYS
from loadcast.sources.workspace import materialize

# Block sizes for partitioning a series, in rows (or grid steps) and in days.
BLOCK_ROWS = 8192
BLOCK_DAYS = 91

LAG_DAYS = (3, 7, 364, 365)


def filter_history(df: DataFrame, start: date) -> DataFrame:
    """Keep the rows on or after ``start``."""
    return df.filter(F.col("ts") >= midnight_literal(start))


def day_offset_window(offset_days: int, keys: Sequence[str] = ZONE_KEYS) -> WindowSpec:
    """Return a window over the series' rows at the same time of day, ``offset_days`` days away.

    Offsets used in the same projection share a single sort.
    """
    return (
        Window.partitionBy(*keys, time_of_day("ts"))
        .orderBy(epoch_day("ts"))
        .rangeBetween(offset_days, offset_days)
    )


def value_at_day_offset(
    value: Column | str,
    offset_days: int,
    keys: Sequence[str] = ZONE_KEYS,
    first_by: str | None = None,
) -> Column:
    """Return the series' value at the same time of day, ``offset_days`` days away, or null if there is no such row.

    Each window partition covers one time of day of one series, so it has at most one row per day. With ``first_by``,
    duplicate timestamps are allowed and the row with the lowest value in that column is used.
    """
    return (min_by(value, first_by) if first_by else F.max(value)).over(
        day_offset_window(offset_days, keys)
    )


def lag_columns(
    col: str = TARGET,
    lag_days: Iterable[int] = LAG_DAYS,
    keys: Sequence[str] = ZONE_KEYS,
    first_by: str | None = None,
) -> dict[str, Column]:
    """Build ``lag_<n>`` columns with the value exactly ``n`` wall-clock days earlier, or null if there is none."""
    return {f"lag_{n}": value_at_day_offset(col, -n, keys, first_by) for n in lag_days}


def add_time_lags(
    df: DataFrame,
    col: str = TARGET,
    lag_days: Iterable[int] = LAG_DAYS,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Add the columns built by :func:`lag_columns`."""
    return df.withColumns(lag_columns(col, lag_days, keys))


def filter_grid_rows(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str], minutes: int = STEP_MINUTES
) -> DataFrame:
    """Keep the rows aligned to the time grid, with their step index as ``_x``."""
    step = step_index("ts", minutes)
    return df.filter(step_start(step, minutes) == F.col("ts")).select(
        *keys, step.alias("_x"), *cols
    )


def build_grid_blocks(
    df: DataFrame, keys: Sequence[str], minutes: int, block_rows: int
) -> DataFrame:
    """Return one row per block of each series' time grid, with the block's step range as ``_first`` and ``_last``."""
    step = step_index("ts", minutes)
    bounds = df.groupBy(*keys).agg(
        F.min(step).alias("_first"), F.max(step).alias("_last")
    )
    block = explode(
        sequence(
            floor(F.col("_first") / block_rows), floor(F.col("_last") / block_rows)
        )
    )
    block_start = F.col("_block") * block_rows
    return bounds.withColumn("_block", block).withColumns(
        {
            "_first": greatest("_first", block_start),
            "_last": least("_last", block_start + block_rows - 1),
        }
    )


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ZONE_KEYS,
    block: Column | None = None,
) -> DataFrame:
    """Replace each null with the last non-null value in its column, with no limit on the gap length."""
    block = time_block_index("ts", BLOCK_DAYS) if block is None else block
    previous_cols = {f"_earlier_{name}": F.col(name) for name in cols}
    filled_cols = {name: coalesce(name, f"_earlier_{name}") for name in cols}
    return (
        with_neighbours(df, keys, "ts", block, before=previous_cols)
        .withColumns(filled_cols)
        .drop(*previous_cols)
    )


def resample_grid(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ZONE_KEYS,
    fill: bool = False,
    minutes: int = STEP_MINUTES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Resample each series to a regular grid between its first and last timestamps, dropping off-grid rows.

    Generated rows have ``observed`` set to false and null values, or forward-filled values if ``fill`` is set. They
    are exploded from the preceding input row or block start after the last shuffle.
    """
    df = materialize(df.select(*keys, "ts", *cols))
    block = floor(F.col("_x") / block_rows)
    observed_rows = filter_grid_rows(df, cols, keys, minutes).withColumn(
        "observed", lit(True)
    )
    block_starts = build_grid_blocks(df, keys, minutes, block_rows).select(
        *keys, F.col("_first").alias("_x"), "_last"
    )
    anchors = observed_rows.join(block_starts, [*keys, "_x"], "full").withColumn(
        "ts", step_start("_x", minutes)
    )
    if fill:
        anchors = forward_fill(anchors, cols, keys, block)

    block_window = Window.partitionBy(*keys, block).orderBy("_x")
    end_step = coalesce(
        lead("_x").over(block_window) - 1, first("_last").over(block_window)
    )
    is_observed = F.col("observed").isNotNull() & (F.col("_step") == F.col("_x"))
    value_cols = (
        cols if fill else [when(is_observed, F.col(name)).alias(name) for name in cols]
    )
    return (
        anchors.withColumn("_until", end_step)
        .withColumn("_step", explode(sequence("_x", "_until")))
        .select(
            *keys,
            step_start("_step", minutes).alias("ts"),
            is_observed.alias("observed"),
            *value_cols,
        )
    )


def interpolate_linear(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ZONE_KEYS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Linearly interpolate nulls by row position. Leading nulls are kept; trailing nulls are forward-filled."""

    def endpoint_columns(side: int) -> dict[str, Column]:
        positions = {
            f"_x{side}_{name}": when(isnotnull(name), F.col("_x")) for name in cols
        }
        return positions | {f"_y{side}_{name}": F.col(name) for name in cols}

    def interpolate(name: str) -> Column:
        x0, y0, x1, y1 = (
            F.col(f"_{coordinate}_{name}") for coordinate in ("x0", "y0", "x1", "y1")
        )
        return coalesce(name, y0 + (y1 - y0) * (F.col("_x") - x0) / (x1 - x0), y0)

    numbered = with_row_number(df, keys, ["ts"], "_x")
    before = endpoint_columns(0)
    after = endpoint_columns(1)
    n_tasks = estimate_task_count(numbered, elements=len(before) + len(after))
    with_endpoints = with_neighbours(
        numbered, keys, "_x", floor(F.col("_x") / block_rows), before, after, n_tasks
    )
    return with_endpoints.withColumns(
        {name: interpolate(name) for name in cols}
    ).select(*df.columns)


def add_rolling_stats(
    df: DataFrame,
    col: str = TARGET,
    window_days: int = 365,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Add ``n_known``, ``rolling_sum`` and ``rolling_mean`` of the non-null values in ``(ts - window_days, ts]``.

    Each window has three parts: the remainder of its oldest day, the full days in between, and the current day up to
    ``ts``. Full days come from daily totals, and the oldest day's rows are shifted forward to the day they leave the
    window. No window partition holds more than two days of input rows, and nothing is subtracted, so an outlier
    leaves no floating-point error in later windows.
    """
    day_keys = [*keys, "_day"]
    expiring = df.filter(isnotnull(col)).select(
        *keys,
        (F.col("ts") + days_interval(window_days)).alias("ts"),
        F.col(col).alias("_expiring"),
    )
    full_days_window = (
        Window.partitionBy(*keys).orderBy("_day").rangeBetween(1 - window_days, -1)
    )
    full_day_totals = (
        df.groupBy(*keys, epoch_day("ts").alias("_day"))
        .agg(count(col).alias("_count"), F.sum(col).alias("_sum"))
        .withColumns(
            {
                name: F.sum(name).over(full_days_window) if window_days > 1 else lit(0)
                for name in ("_count", "_sum")
            }
        )
    )
    current_day_window = Window.partitionBy(*day_keys).orderBy("ts")
    # On timestamp ties the original row sorts first, which excludes the value that expires at exactly that time.
    oldest_day_window = Window.partitionBy(*day_keys).orderBy(
        desc("ts"), asc_nulls_first("_expiring")
    )

    def rolling_total(agg_func, full_days_col: str) -> Column:
        parts = (
            agg_func("_expiring").over(oldest_day_window),
            F.col(full_days_col),
            agg_func(col).over(current_day_window),
        )
        return sum(coalesce(part, lit(0)) for part in parts)

    combined = df.unionByName(expiring, allowMissingColumns=True).withColumn(
        "_day", epoch_day("ts")
    )
    return (
        join_large(combined, full_day_totals, day_keys)
        .withColumns(
            {
                "n_known": rolling_total(count, "_count"),
                "_total": rolling_total(F.sum, "_sum"),
            }
        )
        .filter(isnull("_expiring"))
        .select(
            *df.columns,
            "n_known",
            when(F.col("n_known") > 0, F.col("_total")).alias("rolling_sum"),
            try_divide("_total", "n_known").alias("rolling_mean"),
        )
    )


def level_rescale(
    df: DataFrame,
    origins: DataFrame,
    col: str = TARGET,
    name: str = "rescaled",
    window_days: int = 365,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Add column ``name`` with the value scaled by ``rolling_sum / anchor_sum``.

    ``anchor_sum`` is the rolling sum at the last row before the forecast origin.
    """
    before_origin = attach(df, origins, keys).filter("ts < origin")
    anchors = before_origin.groupBy(*keys).agg(F.max("ts").alias("_anchor"))
    anchor_sums = (
        attach(df, anchors, keys)
        .filter(
            (F.col("ts") > F.col("_anchor") - days_interval(window_days))
            & (F.col("ts") <= F.col("_anchor"))
        )
        .groupBy(*keys)
        .agg(F.sum(col).alias("anchor_sum"))
    )
    return attach(
        add_rolling_stats(df, col, window_days, keys), anchor_sums, keys, "left"
    ).withColumn(name, F.col(col) * try_divide("rolling_sum", "anchor_sum"))
