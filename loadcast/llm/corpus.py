"""Shared helpers for reading documents, building join keys and processing Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.operators.joins import attach

# Output of an executor-side function: a mapping from column names to lists, NumPy arrays or Arrow arrays.
ColumnBatch = Mapping[str, object]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return documents.select(
        col(id_column).cast("long").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    text_hash = xxhash64(text_or_empty(text_column))
    return struct(
        col(id_column).cast("long").alias("doc_id"), text_hash.alias("text_hash")
    ).alias("key")


def join_findings(
    documents: DataFrame, findings: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Nest each input row in a ``document`` struct and left join ``findings`` on :func:`document_key`."""
    keyed_df = documents.select(
        struct("*").alias("document"), document_key(id_column, text_column)
    )
    return attach(keyed_df, findings, ["key"], "left", spread=["key"], salts=1)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Wrap ``mapInArrow`` for a function that yields ``ColumnBatch`` mappings."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield from pa.table(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], ColumnBatch], schema: str
) -> DataFrame:
    """Wrap ``applyInArrow`` for a function that returns a ``ColumnBatch``. The caller must bound the group size."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Slice batches into about ``max_bytes`` of text each to keep intermediate arrays small. Texts are never split."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
            + 64
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, stop - start)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the length of each list."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
