"""Bucketed corpus storage that supports multiple passes without shuffling the text."""

from collections.abc import Callable
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, shiftright

from loadcast.llm.corpus import (
    ColumnBatch,
    ddl_to_arrow_schema,
    map_groups,
    split_batches_by_bytes,
)
from loadcast.sources.workspace import resolve_output_dir

# A block holds at most 2 ** BLOCK_BITS rows from one input partition. A task loads one block into memory at a time.
BLOCK_BITS = 12


def with_block_id(df: DataFrame) -> DataFrame:
    """Add a ``block`` id column derived from the ``row`` id."""
    return df.withColumn("block", shiftright("row", BLOCK_BITS))


class BlockStore:
    """Rows written once to shared storage, without repartitioning, each with a unique ``row`` id.

    The files are bucketed by block, so only the results of one pass are shuffled for the next, never the text. Blocks
    are assigned by row position, so a frequent source, id or duplicated text cannot skew their sizes.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        n_buckets = min(int(spark.conf.get(key)) for key in conf_keys)
        table_name = f"loadcast_blocks_{uuid4().hex}"
        writer = with_block_id(
            df.withColumn("row", monotonically_increasing_id())
        ).write.bucketBy(n_buckets, "block")
        writer.saveAsTable(
            table_name, "parquet", path=resolve_output_dir(spark), compression="zstd"
        )
        self.rows = spark.table(table_name)
        # Safe to drop: the resolved plan retains the bucketing, and dropping an external table keeps its files.
        spark.sql(f"DROP TABLE {table_name}")

    def visit(
        self,
        side_input: DataFrame,
        func: Callable[[pa.Table, pa.Table], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with the ``side_input`` rows that match it by ``block`` or ``row``."""
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(block: pa.Table, block_side_input: pa.Table) -> pa.Table:
            return pa.table(func(block, block_side_input), schema=arrow_schema)

        keyed_df = (
            side_input if "block" in side_input.columns else with_block_id(side_input)
        )
        return (
            self.rows.groupBy("block")
            .cogroup(keyed_df.groupBy("block"))
            .applyInArrow(process_block, schema)
        )

    def repeated_keys(self, key_func: Callable[[pa.Array], np.ndarray]) -> DataFrame:
        """Return each block's 64-bit text keys that occur more than once in the corpus, with their corpus-wide counts.

        Counts are pre-aggregated within blocks, so even a hot key shuffles only one row per block.
        """

        def count_keys(block: pa.Table) -> ColumnBatch:
            keys = np.concatenate(
                [
                    key_func(batch["text"])
                    for batch in split_batches_by_bytes(block.to_batches())
                ]
            )
            keys, counts = np.unique(keys.view(np.int64), return_counts=True)
            return {
                "block": np.full(len(keys), block["block"][0].as_py()),
                "key": keys,
                "count": counts,
            }

        texts = self.rows.select("block", "text")
        block_counts = map_groups(
            texts, ["block"], count_keys, "block long, key long, count long"
        )
        return block_counts.withColumn(
            "count", F.sum("count").over(Window.partitionBy("key"))
        ).filter("count > 1")


def build_key_count_lookup(key_counts: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a lookup from keys to corpus-wide counts, given one block's rows of :meth:`BlockStore.repeated_keys`."""
    key_counts = key_counts.sort_by("key")
    repeated_keys = np.append(key_counts["key"].to_numpy(), np.iinfo(np.int64).max)
    counts = np.append(key_counts["count"].to_numpy(), 1)

    def get_counts(keys: np.ndarray) -> np.ndarray:
        indices = repeated_keys.searchsorted(keys.view(np.int64))
        return np.where(
            repeated_keys[indices] == keys.view(np.int64), counts[indices], 1
        )

    return get_counts
