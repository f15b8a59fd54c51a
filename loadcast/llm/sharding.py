"""Size-balanced sharding with a fixed number of virtual slots.

Each record hashes to one of thousands of slots, and a small map assigns each slot to a shard. Rebalancing or changing
the shard count creates a new map version that reassigns as few slots as possible; records in other slots do not move.

Records are hashed by text, so identical texts share a shard. The exception is a hot key: a duplicated text whose copies
together exceed the target shard size. The map lists these texts, and their records are salted with the document id.
"""

import heapq
import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    from_json,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from loadcast.llm.corpus import text_or_empty
from loadcast.operators.ordered import with_row_number
from loadcast.sources.filesystem import Folder
from loadcast.sources.workspace import stage

# Bytes stored per record in addition to its text: an id and a length.
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """One version of the shard layout: each slot's shard and last measured size, and the hashes of the salted texts."""

    version: int
    shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    spread_texts: list[int]

    def slot(self, doc_id: Column, text_hash: Column) -> Column:
        """Return a record's virtual slot."""
        return _compute_slot(
            doc_id, text_hash, len(self.shard_of_slot), self.spread_texts
        )

    def shard(self, slot: Column) -> Column:
        """Return a virtual slot's shard. The map is embedded in the query plan as one literal, which avoids a join."""
        return from_json(lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]


def _compute_slot(
    doc_id: Column, text_hash: Column, num_slots: int, salted_hashes: list[int]
) -> Column:
    key = when(text_hash.isin(salted_hashes), xxhash64(text_hash, doc_id)).otherwise(
        text_hash
    )
    return pmod(key, lit(num_slots)).cast("int")


def measure_records(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Compute ``doc_id``, ``size``, ``text_hash`` and the ``text_crc32`` checksum for each row in a single pass.

    Null text is treated as empty. A long text stays one record, even if it exceeds the target shard size. Null ids and
    duplicate rows are kept; rows with the same id and text always share a shard. Other columns are ignored.
    """
    text = text_or_empty(text_column)
    records = documents.select(
        col(id_column).cast("long").alias("doc_id"),
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        xxhash64(text).alias("text_hash"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    return stage(records)


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap | None:
    """Load a version of the slot map, by default the latest. Return ``None`` if no map has been saved yet."""
    folder = Folder(spark, map_dir)
    file_name = (
        folder.last_name("*.json") if version is None else f"{version:010d}.json"
    )
    return SlotMap(**json.loads(folder.read_text(file_name))) if file_name else None


def rebalance(
    records: DataFrame,
    map_dir: str,
    num_shards: int,
    num_slots: int = 8192,
    tolerance: float = 0.01,
) -> SlotMap:
    """Sum the bytes per slot from :func:`measure_records` and write the next version of the slot map to ``map_dir``.

    Slots move only if their shard no longer exists, or while the largest and smallest shards differ by more than
    ``tolerance`` times the target shard size. ``num_slots`` applies to the first version only. Empty input produces
    an evenly distributed map.
    """
    previous_map = load_slot_map(records.sparkSession, map_dir) or SlotMap(
        0, 0, [num_shards] * num_slots, [], []
    )
    num_slots = len(previous_map.shard_of_slot)
    if not 1 <= num_shards <= num_slots:
        raise ValueError(
            f"The number of shards must be from 1 to the {num_slots} slots"
        )
    target_bytes = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
    # Fewer than ``num_shards`` texts can exceed the target shard size, so the hot keys are safe to collect.
    text_stats = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    hot_keys = text_stats.filter(
        (col("size") > target_bytes) & (col("copies") > 1)
    ).collect()
    salted_hashes = sorted(
        {*previous_map.spread_texts, *(row.text_hash for row in hot_keys)}
    )

    slot = _compute_slot(col("doc_id"), col("text_hash"), num_slots, salted_hashes)
    bytes_by_slot = dict(records.groupBy(slot).agg(F.sum("size")).collect())
    slot_bytes = [bytes_by_slot.get(slot_id, 0) for slot_id in range(num_slots)]
    assignments = _reassign_slots(
        np.array(previous_map.shard_of_slot),
        np.array(slot_bytes),
        num_shards,
        tolerance * target_bytes,
    )
    new_map = SlotMap(
        previous_map.version + 1,
        num_shards,
        assignments.tolist(),
        slot_bytes,
        salted_hashes,
    )
    Folder(records.sparkSession, map_dir).write_text(
        f"{new_map.version:010d}.json", json.dumps(asdict(new_map))
    )
    return new_map


def _reassign_slots(
    assignments: np.ndarray, sizes: np.ndarray, num_shards: int, max_imbalance: float
) -> np.ndarray:
    """Place unassigned slots, largest first, on the least loaded shard, then greedily move slots to reduce skew."""
    load_heap = sorted(
        (int(sizes[assignments == shard].sum()), shard) for shard in range(num_shards)
    )
    for slot in sorted(
        np.flatnonzero(assignments >= num_shards), key=lambda slot: -sizes[slot]
    ):
        load, shard = load_heap[0]
        assignments[slot] = shard if sizes[slot] else slot % num_shards
        heapq.heapreplace(load_heap, (load + int(sizes[slot]), shard))
    while True:
        loads = np.bincount(assignments, sizes, num_shards)
        imbalance = loads.max() - loads.min()
        # Moving a slot to the least loaded shard cuts the sum of squared loads by twice its gain, so this terminates.
        gains = sizes * (loads[assignments] - loads.min() - sizes)
        if imbalance <= max_imbalance or gains.max() <= 0:
            return assignments
        assignments[gains.argmax()] = loads.argmin()


def build_shard_index(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position`` to the output of :func:`measure_records`.

    Positions are contiguous from 0 within each shard, ordered by slot, text hash and id. Duplicate rows get
    consecutive positions.
    """
    assigned = records.withColumn(
        "virtual_slot", slot_map.slot(col("doc_id"), col("text_hash"))
    )
    assigned = assigned.withColumn("shard", slot_map.shard(col("virtual_slot")))
    numbered = with_row_number(
        assigned, ["shard"], ["virtual_slot", "text_hash", "doc_id"], "position"
    )
    return numbered.withColumn("position", col("position") - 1)


def write_shards(
    documents: DataFrame,
    slot_map: SlotMap,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Write each input row to ``<path>/shard=<n>`` as a ``document`` struct alongside its ``virtual_slot``.

    The output directory must not exist. Slot ranges are written in parallel, and each shard's files follow the sort
    order of :func:`build_shard_index`.
    """
    doc_id = col(id_column).cast("long")
    text_hash = xxhash64(text_or_empty(text_column))
    df = documents.select(
        struct("*").alias("document"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    df = df.withColumn("virtual_slot", slot_map.slot(col("doc_id"), col("text_hash")))
    sort_keys = ["shard", "virtual_slot", "text_hash", "doc_id"]
    df = df.withColumn("shard", slot_map.shard(col("virtual_slot"))).repartitionByRange(
        *sort_keys
    )
    df.sortWithinPartitions(*sort_keys).drop("doc_id", "text_hash").write.parquet(
        path, partitionBy="shard"
    )
