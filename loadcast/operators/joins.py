"""Skew-resistant joins for tables in which a single key may hold a large share of the rows.

Spark estimates a table's size from its compressed files. For these tables the estimate is far off in both directions:
a table with one row per zone is assumed to be as large as its input, and a few columns of a large table look small
enough to broadcast. These joins therefore use a measured size, or an explicit join hint when both sides are large.
"""

import re
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    broadcast,
    collect_list,
    explode,
    inline,
    isnotnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DatetimeType,
    DecimalType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
)

from loadcast.operators.sizing import repartition_by_keys, estimate_task_count
from loadcast.sources.workspace import materialize

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"

_WORD_BYTES = 8
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DatetimeType,
    AnsiIntervalType,
    NullType,
)

_table_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, which is negative if broadcasting is disabled."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(BROADCAST_THRESHOLD_KEY).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size in bytes: one word plus any variable-length or nested data."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(0),
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        payload_bytes = _value_size_bytes(
            map_keys(value), keys_type
        ) + _value_size_bytes(map_values(value), values_type)
    elif isinstance(data_type, _FIXED_WIDTH_TYPES):
        payload_bytes = lit(
            2 * _WORD_BYTES if isinstance(data_type, DecimalType) else 0
        )
    else:
        raise TypeError(f"Cannot measure a value of type {data_type.simpleString()}")
    return zeroifnull(payload_bytes).cast("long") + _WORD_BYTES


def size_in_bytes(df: DataFrame) -> int:
    """Measure the uncompressed size of a DataFrame, including nested values."""
    return df.agg(F.sum(_value_size_bytes(struct("*"), df.schema))).first()[0] or 0


def _can_broadcast(df: DataFrame) -> bool:
    if df not in _table_size_cache:
        _table_size_cache[df] = size_in_bytes(df)
    return _table_size_cache[df] <= get_broadcast_threshold(df.sparkSession)


def with_salt(rows: DataFrame, spread: Sequence[str], salts: int = 64) -> DataFrame:
    """Add a ``_salt`` column to split skewed keys. It hashes ``spread``, so it is deterministic across task retries."""
    return rows.withColumn("_salt", pmod(xxhash64(*spread), lit(salts)).cast("int"))


def attach(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread: Sequence[str] = ("ts",),
    salts: int = 16,
    tasks: int = 1,
) -> DataFrame:
    """Join a much smaller lookup table, such as one with a row per zone, to ``rows``.

    The lookup table is materialized and measured eagerly. If it fits the session's broadcast threshold, it is broadcast
    and ``rows`` is not shuffled. Otherwise, each key is salted into ``salts`` buckets by the ``spread`` columns. A
    table returned by :func:`materialize` is not written again, and is measured only once across all its joins.
    See :func:`join_large` for ``tasks``.
    """
    lookup_df = materialize(lookup_df)
    if _can_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(keys), how)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(salts - 1)))
    )
    return join_large(
        with_salt(rows, spread, salts), replicated_df, [*keys, "_salt"], how, tasks
    ).drop("_salt")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys_df`` before an expensive step. Keep all rows if the keys cannot be broadcast."""
    keys_df = materialize(keys_df.distinct())
    return (
        rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if _can_broadcast(keys_df)
        else rows
    )


def join_large(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tasks: int = 1,
) -> DataFrame:
    """Sort-merge join two large tables on a nearly unique key. Neither side is ever broadcast.

    If ``left`` has wide rows, pass its :func:`estimate_task_count` as ``tasks``.
    """
    return repartition_by_keys(left, on, tasks).join(right.hint("merge"), list(on), how)


def join_narrow(wide: DataFrame, narrow: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add a few columns to a wide table with an inner shuffle hash join. ``wide`` is counted but not sorted.

    ``narrow`` must have at most one row per key of ``wide``, so that each of its partitions fits in a hash table.
    """
    return repartition_by_keys(wide, on, estimate_task_count(wide)).join(
        narrow.hint("shuffle_hash"), list(on)
    )


def join_range_partitioned(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two large tables, range-partitioned by the join key so that sorting by it needs no further shuffle.

    Both tables are read more than once.
    """

    def pack_non_key_columns(df: DataFrame, name: str) -> DataFrame:
        return df.dropna(subset=list(on)).select(
            *on, struct(*df.drop(*on).columns).alias(name)
        )

    union_df = pack_non_key_columns(left, "_left").unionByName(
        pack_non_key_columns(right, "_right"), allowMissingColumns=True
    )
    partitioned_df = union_df.repartitionByRange(
        estimate_task_count(left, elements=len(right.columns)), *map(asc_nulls_last, on)
    )
    matched_df = partitioned_df.withColumn(
        "_right", collect_list("_right").over(Window.partitionBy(*on))
    )
    return matched_df.filter(isnotnull("_left")).select(
        *on, "_left.*", inline("_right")
    )


def look_up(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    how: str = "left",
    salts: int = 64,
) -> DataFrame:
    """Join a large lookup table to ``rows``, whose join keys may be skewed.

    ``rows`` is salted by the ``spread`` columns. Only matching lookup rows are replicated, once per salt in use.
    """
    salted_df = with_salt(rows, spread, salts)
    salted_keys_df = salted_df.select(*keys, "_salt").distinct()
    return join_large(
        salted_df, join_large(lookup_df, salted_keys_df, keys), [*keys, "_salt"], how
    ).drop("_salt")
