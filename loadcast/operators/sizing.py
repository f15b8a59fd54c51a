"""Size shuffle partitions by the in-memory size of their rows.

Spark sizes scans and coalesced partitions by compressed bytes. These tables compress about 20x, so a task that sorts or
aggregates such a partition needs more memory as the table grows, and spills on both sides of the shuffle.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, rand, when, xxhash64

TASK_BYTES = 128 << 20

_MIN_TASK_BYTES = 8 << 20
_WORD_BYTES = 8
_SKEW_SAMPLE_FRACTION = 0.001


def estimate_row_bytes(df: DataFrame, elements: int = 0) -> int:
    """Estimate the in-memory size of a row of numbers and short strings, plus ``elements`` values in nested columns."""
    n_string_cols = sum(dtype == "string" for _, dtype in df.dtypes)
    return _WORD_BYTES * (2 + len(df.columns) + 2 * n_string_cols + elements)


def estimate_task_count(
    df: DataFrame, n_rows: int | None = None, elements: int = 0
) -> int:
    """Estimate the tasks needed for each to hold at most ``TASK_BYTES``. Counts ``df`` unless ``n_rows`` is given."""
    total_bytes = (df.count() if n_rows is None else n_rows) * estimate_row_bytes(
        df, elements
    )
    min_parallelism = min(
        ceil(total_bytes / _MIN_TASK_BYTES),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return max(1, min_parallelism, ceil(total_bytes / TASK_BYTES))


def round_up_to_core_multiple(df: DataFrame, tasks: int) -> int:
    """If ``tasks`` exceeds the core count, round it up to a multiple of it so that no core idles in the last wave."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return tasks if tasks <= cores else cores * ceil(tasks / cores)


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], tasks: int
) -> DataFrame:
    """Hash-partition by ``keys`` into ``tasks`` partitions (see :func:`estimate_task_count`). No-op for one task."""
    return df.repartition(tasks, *keys) if tasks > 1 else df


def _estimate_key_skew(df: DataFrame, key: Sequence[str]) -> tuple[int, float]:
    """Return the total row count and the estimated row count of the most frequent key, in a single pass."""
    sampled_key_hash = when(rand(0) < _SKEW_SAMPLE_FRACTION, xxhash64(*key)).alias(
        "drawn"
    )
    counts_df = df.select(sampled_key_hash).groupBy("drawn").count()
    n_rows, max_sample_count = (
        counts_df.agg(F.sum("count"), F.max(when(isnotnull("drawn"), col("count"))))
        .fillna(0)
        .first()
    )
    return n_rows, max_sample_count / _SKEW_SAMPLE_FRACTION


def reduce_range_partitioned(
    df: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    elements: int = 0,
) -> DataFrame:
    """Apply ``reduce_fn``, which combines the rows of each key, with the data range-partitioned into bounded tasks.

    When most keys are rare, map-side aggregation saves little and makes each scan task buffer all of its input. It is
    therefore only used if a single key would exceed ``TASK_BYTES``. ``df`` is read several times, so it should come
    directly from files or a checkpoint.
    """
    n_rows, max_key_rows = _estimate_key_skew(df, key)
    if (tasks := estimate_task_count(df, n_rows, elements)) == 1:
        return reduce_fn(df)
    if max_key_rows * estimate_row_bytes(df, elements) > TASK_BYTES:
        return reduce_fn(df).repartitionByRange(tasks, *key)
    return reduce_fn(df.repartitionByRange(tasks, *key))
