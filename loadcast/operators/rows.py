"""Deduplication and small relational helpers."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, isnotnull, lit, min_by

from loadcast.functions.numeric import finite_or_null


def dedupe_first(
    df: DataFrame, on: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order.

    Spark also applies the one-row limit before the shuffle, so a heavily duplicated key shuffles only one row per
    task.
    """
    row_number = F.row_number().over(Window.partitionBy(*on).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_first_with_ties(df: DataFrame, on: Sequence[str], order: str) -> DataFrame:
    """Keep the top-ranked rows per key, including ties. Shuffle behaviour is the same as for :func:`dedupe_first`."""
    rank = F.rank().over(Window.partitionBy(*on).orderBy(order))
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def dedupe_by_min_id(df: DataFrame, on: Sequence[str], id_column: str) -> DataFrame:
    """Keep the row with the lowest ID per key. For a few numeric columns, this is faster than :func:`dedupe_first`."""
    return df.groupBy(*on).agg(
        *(min_by(name, id_column).alias(name) for name in df.columns if name not in on)
    )


def distinct_rows(
    df: DataFrame, cols: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the distinct rows, or the distinct combinations of ``cols`` if given."""
    return (df.select(*cols) if cols else df).distinct()


def append_history(history_df: DataFrame, *batches: DataFrame) -> DataFrame:
    """Union stored rows and new batches by name, adding a ``batch`` number that starts at 0 for the stored rows."""
    numbered_dfs = (
        df.withColumn("batch", lit(batch_id))
        for batch_id, df in enumerate((history_df, *batches))
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), numbered_dfs
    )


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``cols`` is null, NaN or infinite."""
    return df.filter(
        reduce(
            and_, (isnotnull(name) & finite_or_null(name).isNotNull() for name in cols)
        )
    )


def normalize_columns(
    df: DataFrame, aliases: Mapping[str, Sequence[str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Coalesce the aliases present in ``df`` into their canonical columns, dropping all others except ``keep``."""
    present_aliases = {
        name: [alias for alias in candidates if alias in df.columns]
        for name, candidates in aliases.items()
    }
    return df.select(
        *keep,
        *(
            coalesce(*candidates).alias(name)
            for name, candidates in present_aliases.items()
            if candidates
        )
    )


def sort_series(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sort rows for a sink, nulls last. Range partitioning spreads a long series over as many files as it needs."""
    return df.orderBy(*(asc_nulls_last(name) for name in by))
