"""Order-dependent calculations over groups of any size.

A window over a whole zone would run in a single task. These operators split each group into consecutive blocks, apply
the window within each block, and propagate values between blocks through a summary table with one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    median,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from loadcast.operators.joins import attach, join_large
from loadcast.sources.workspace import materialize

# Maximum rows of one group that a task may hold at once: a little over four years of 15-minute data.
MAX_GROUP_ROWS = 150_000


def _preceding_rows_window(keys: Sequence[str], order: Column | str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID ``_block`` and an ``_id`` consecutive within it.

    Range boundaries are sampled from the data, so partitions stay balanced however the values cluster. The result is
    checkpointed because resampling would produce different boundaries.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        sorted_df.withColumns(
            {"_block": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order``, which must have no ties."""
    partitioned_df = _range_partition(df, [*keys, *order])
    rows_before = zeroifnull(
        F.sum("_rows").over(_preceding_rows_window(keys, "_block"))
    )
    offsets_df = (
        partitioned_df.groupBy(*keys, "_block")
        .agg(count("*").alias("_rows"), F.min("_id").alias("_first_id"))
        .select(*keys, "_block", (rows_before - col("_first_id") + 1).alias("_shift"))
    )
    joined_df = attach(partitioned_df, offsets_df, [*keys, "_block"], spread=["_id"])
    return joined_df.select(*df.columns, (col("_id") + col("_shift")).alias(name))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    tasks: int = 1,
) -> DataFrame:
    """Add the nearest non-null value of each expression strictly ``before`` or ``after`` each row, at any distance.

    ``order`` must be unique within a group and ``block`` must be non-decreasing in that order. See :func:`join_large`
    for ``tasks``.
    """
    neighbour_specs = [
        (name, value, asc, max_by) for name, value in (before or {}).items()
    ]
    neighbour_specs += [
        (name, value, desc, min_by) for name, value in (after or {}).items()
    ]
    block_keys = [*keys, "_block"]
    boundary_aggs = []
    carry_cols = []
    neighbour_cols = {}
    for name, value, direction, boundary_fn in neighbour_specs:
        boundary_aggs.append(
            boundary_fn(value, when(value.isNotNull(), col(order))).alias(name)
        )
        carry_cols.append(
            last(name, ignorenulls=True)
            .over(_preceding_rows_window(keys, direction("_block")))
            .alias(name)
        )
        neighbour_cols[name] = coalesce(
            last(value, ignorenulls=True).over(
                _preceding_rows_window(block_keys, direction(order))
            ),
            name,
        )

    blocks_df = df.withColumn("_block", block)
    carry_df = (
        blocks_df.groupBy(*block_keys)
        .agg(*boundary_aggs)
        .select(*block_keys, *carry_cols)
    )
    # The join already partitions the rows by block, so the windows need no additional shuffle.
    return (
        join_large(blocks_df, carry_df, block_keys, tasks=tasks)
        .withColumns(neighbour_cols)
        .drop("_block")
    )


def with_cumulative_weights(
    df: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Add ``weight_below`` and ``weight_above``: the group's total weight at smaller and at larger values.

    Pre-aggregate the weights of equal values so that a frequent value is a single row. Values must not be null.
    """
    block_keys = [*keys, "_block"]
    partitioned_df = _range_partition(df, [*keys, value])

    def sum_weight_below(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        return F.sum(weight).over(window) - F.sum(weight).over(
            window.rangeBetween(0, 0)
        )

    def sum_weight_above(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(weight).over(unbounded_window) - F.sum(weight).over(window)

    block_offsets_df = (
        partitioned_df.groupBy(*block_keys)
        .agg(F.sum(weight).alias(weight))
        .select(
            *block_keys,
            sum_weight_below(keys, "_block").alias("_below"),
            sum_weight_above(keys, "_block").alias("_above"),
        )
    )
    return join_large(partitioned_df, block_offsets_df, block_keys).select(
        *df.columns,
        (col("_below") + sum_weight_below(block_keys, value)).alias("weight_below"),
        (col("_above") + sum_weight_above(block_keys, value)).alias("weight_above"),
    )


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    name: str,
    weight: Column | None = None,
) -> DataFrame:
    """Compute the exact weighted median of ``value`` per group, without collecting a group's values in one task.

    If the weight splits evenly between two values, the result is their mean.
    """
    value_weights_df = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value.alias("_value"))
        .agg(F.sum(lit(1) if weight is None else weight).alias("_weight"))
    )
    # At a median, the difference between the weight below and above is at most the value's own weight.
    imbalance = greatest(
        F.abs(col("weight_below") - col("weight_above")) - col("_weight"), lit(0)
    )
    lower_median = min_by("_value", struct(imbalance, col("_value")))
    upper_median = min_by("_value", struct(imbalance, -col("_value")))
    cumulative_df = with_cumulative_weights(value_weights_df, keys, "_value", "_weight")
    return cumulative_df.groupBy(*keys).agg(
        ((lower_median + upper_median) / 2).alias(name)
    )


def max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def median_by(
    df: DataFrame, keys: Sequence[str], value: str, *others: Column, group_rows: int
) -> DataFrame:
    """Compute the exact ``median`` and any ``others`` aggregates per group, over rows where ``value`` is not null.

    ``group_rows`` is an upper bound on the group size, e.g. from :func:`max_group_size`. Spark's built-in median keeps
    a whole group in memory, so larger groups use :func:`weighted_median` instead.
    """
    grouped = df.filter(isnotnull(value)).groupBy(*keys)
    if group_rows <= MAX_GROUP_ROWS:
        return grouped.agg(*others, median(value).alias("median"))
    medians_df = weighted_median(df, keys, col(value), "median")
    return join_large(grouped.agg(*others), medians_df, keys) if others else medians_df
