"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles, using signature trees.

A single tree over the whole corpus would have saturated bitmaps near its root, so Spark first generates candidate
groups that cover all similar pairs:

1. Each shingle set is hash-partitioned into more *parts* than it can have differences from a similar set. By the
   pigeonhole principle, two similar sets share an identical part, which is among the rarest few of both (prefix
   filtering). Part frequencies are counted over the whole corpus.
2. Sets that share a rare part are assigned to a candidate group. Most documents share none and are pruned here.
3. Large groups are split into bands, and each pair of bands (a *tile*) is one task of bounded size. The task builds a
   signature tree per band and traverses both together. Only this traversal determines which pairs are linked.

Shingles are compared by 64-bit hashes. Texts are never shuffled, and exact duplicates are collapsed before the join.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from loadcast.llm.blocks import BlockStore, build_key_count_lookup
from loadcast.llm.components import (
    LINK_SUMMARY_SCHEMA,
    collapse_duplicates,
    assign_components,
    summarise_links,
)
from loadcast.llm.corpus import (
    ColumnBatch,
    select_id_and_text,
    map_groups,
    split_batches_by_bytes,
)
from loadcast.llm.hashing import hash_ngrams, split_words
from loadcast.llm.signature_tree import (
    build_tree,
    find_similar_pairs,
    build_token_bitmaps,
)
from loadcast.operators.joins import attach, look_up
from loadcast.sources.workspace import materialize

# Fixed cost added to each set's shingle count when sizing bands. This bounds the number of sets in a band of tiny sets.
_PER_SET_OVERHEAD = 256


@dataclass(frozen=True)
class ShingleScheme:
    """Converts texts to shingle sets and partitions those sets into parts for a given similarity threshold."""

    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingle hashes of each text in ascending order."""
        words = split_words(pc.ascii_lower(texts))
        ngram_hashes = hash_ngrams(words.hashes, self.words)
        shingle_sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start < self.words:
                shingle_sets.append(
                    hash_ngrams(words.hashes[start:stop], max(stop - start, 1))
                )
            else:
                sorted_hashes = np.sort(ngram_hashes[start : stop - self.words + 1])
                shingle_sets.append(
                    sorted_hashes[
                        np.concatenate(
                            [[True], sorted_hashes[1:] != sorted_hashes[:-1]]
                        )
                    ]
                )
        return shingle_sets

    def parts(self, shingles: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Return, for each partitioning of a set, its part keys and how many of them a similar set can be missing.

        Two sets must be partitioned identically, so the number of parts depends on the smaller set's size, rounded up
        to a power of two. A set is partitioned for its own size and for every smaller size a similar set can have.
        """
        size, (numerator, denominator) = (
            len(shingles),
            self.threshold.as_integer_ratio(),
        )
        if not size:
            return []
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
        partitionings = []
        for bits in range(
            (-(-size * numerator // denominator)).bit_length(), size.bit_length() + 1
        ):
            max_size = (1 << bits) - 1
            n_parts = max_size * (denominator - numerator) // numerator * 4 // 3 + 1
            boundaries = np.arange(n_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_parts
            )
            offsets = np.concatenate([shingles.searchsorted(boundaries), [size]])
            keys = (
                prefix_sums[offsets[1:]]
                - prefix_sums[offsets[:-1]]
                + boundaries
                + np.uint64(bits << 32)
            )
            partitionings.append(
                (keys, min(size, max_size) * (denominator - numerator) // numerator)
            )
        return partitionings

    def part_keys(self, texts: pa.Array) -> np.ndarray:
        """Return the part keys of all texts as one flat array."""
        keys = [
            keys for shingles in self.sets(texts) for keys, _ in self.parts(shingles)
        ]
        return np.concatenate([np.empty(0, np.uint64), *keys])


def cluster_by_jaccard(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    band_shingles: int = 600_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (directly linked rows) for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``shingle_words`` words has
    its whole word sequence as one shingle. Two rows are linked if their similarity is at least ``threshold``, compared
    using integer arithmetic, and ``component_id`` is the smallest id in the connected component. Each task holds two
    bands of ``band_shingles`` shingles.

    Null, empty and blank texts have no shingles and are never linked; long texts are processed in full. Duplicate rows
    are linked to each other. Rows with null ids are linked like any other, and ``component_id`` is null only if all ids
    in the component are null. Empty input yields empty output. Other columns are ignored.
    """
    blocks = BlockStore(select_id_and_text(documents, id_column, text_column))
    clusters = _cluster_blocks(blocks, shingle_words, threshold, band_shingles)
    return clusters.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    band_shingles: int = 600_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per connected component of :func:`cluster_by_jaccard`.

    The row with the smallest id is kept (nulls last), with ties broken by read order. Rows without words are always
    kept.
    """
    other_columns = (
        struct("*").withField(f"`{text_column}`", lit(False)).alias("others")
    )
    text = col(text_column).cast("string").alias("text")
    blocks = BlockStore(
        documents.select(
            col(id_column).cast("long").alias("doc_id"), text, other_columns
        )
    )
    duplicates = (
        _cluster_blocks(blocks, shingle_words, threshold, band_shingles)
        .filter("NOT is_first")
        .select("row")
    )

    def remove_duplicates(block: pa.Table, duplicate_rows: pa.Table) -> ColumnBatch:
        retained = block.filter(
            pc.invert(pc.is_in(block["row"], duplicate_rows["row"].combine_chunks()))
        )
        return {"text": retained["text"], "others": retained["others"]}

    deduplicated = blocks.visit(
        duplicates,
        remove_duplicates,
        blocks.rows.select("text", "others").schema.toDDL(),
    )
    return deduplicated.select(
        col("others").withField(f"`{text_column}`", col("text")).alias("row")
    ).select("row.*")


def _cluster_blocks(
    blocks: BlockStore, shingle_words: int, threshold: float, band_shingles: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word at least, and the threshold must be above 0 and at most 1"
        )
    scheme = ShingleScheme(shingle_words, Fraction(threshold).limit_denominator(10**6))
    schema = "row long, id long, n_shingles long, digest binary, rare_parts array<long>"
    signatures = blocks.visit(
        blocks.repeated_keys(scheme.part_keys),
        partial(_compute_signatures, scheme),
        schema,
    )
    signatures = materialize(signatures)
    nodes = collapse_duplicates(signatures, "n_shingles", "rare_parts")
    tiles = _build_tiles(blocks, _assign_candidate_groups(nodes), scheme, band_shingles)
    links = map_groups(
        tiles,
        ["group", "low", "high"],
        partial(_join_tile, scheme.threshold),
        LINK_SUMMARY_SCHEMA,
    )
    return assign_components(signatures.drop("rare_parts"), nodes, links)


def _compute_signatures(
    scheme: ShingleScheme, block: pa.Table, repeated: pa.Table
) -> ColumnBatch:
    """Return each row's rarest parts that also occur elsewhere and, if there are any, a digest of its shingle set."""
    lookup_counts = build_key_count_lookup(repeated)
    sizes = []
    digests = []
    rare_parts = []
    for batch in split_batches_by_bytes(block.to_batches()):
        for shingles in scheme.sets(batch["text"]):
            shared_keys = []
            for keys, max_missing in scheme.parts(shingles):
                counts = lookup_counts(keys)
                if (n_unique := np.count_nonzero(counts == 1)) <= max_missing:
                    shared_keys += (
                        keys[np.lexsort((keys, counts))[n_unique : max_missing + 1]]
                        .view(np.int64)
                        .tolist()
                    )
            sizes.append(len(shingles))
            digests.append(
                hashlib.blake2b(shingles, digest_size=16).digest()
                if shared_keys
                else None
            )
            rare_parts.append(shared_keys)
    signature_columns = {
        "n_shingles": sizes,
        "digest": digests,
        "rare_parts": rare_parts,
    }
    return {"row": block["row"], "id": block["doc_id"], **signature_columns}


def _assign_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Assign ``groups`` to each node that shares a rare part, so that any two nodes sharing one have a common group.

    Near-duplicates share many parts. To route them to few tasks, each part is mapped to its smallest node (its leader),
    and each leader to the smallest leader of any of its nodes. Unlike full connected components, two rounds of label
    propagation cannot merge arbitrarily long chains.
    """
    node_parts = nodes.select(
        "node", "copies", "n_shingles", explode("rare_parts").alias("part")
    )
    part_leaders = node_parts.groupBy("part").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    node_leaders = look_up(
        node_parts,
        part_leaders.filter("leader < last").drop("last"),
        ["part"],
        ["node"],
        "inner",
    ).drop("part")
    node_leaders = materialize(
        node_leaders.distinct().withColumn(
            "smallest", F.min("leader").over(Window.partitionBy("node"))
        )
    )
    node_groups = look_up(
        node_leaders,
        node_leaders.groupBy("leader").agg(F.min("smallest").alias("group")),
        ["leader"],
        ["node"],
    )
    return materialize(
        node_groups.groupBy("node", "copies", "n_shingles").agg(
            collect_set("group").alias("groups")
        )
    )


def _build_tiles(
    blocks: BlockStore, members: DataFrame, scheme: ShingleScheme, band_shingles: int
) -> DataFrame:
    """Replicate each member's shingle set to every (``low``, ``high``) tile in its groups that covers its ``band``."""

    def read_shingle_sets(block: pa.Table, member_rows: pa.Table) -> ColumnBatch:
        texts = block.select(["text"]).take(
            pc.index_in(member_rows["row"], block["row"].combine_chunks())
        )
        serialized = [
            shingles.tobytes()
            for batch in split_batches_by_bytes(texts.to_batches())
            for shingles in scheme.sets(batch["text"])
        ]
        return {
            "node": member_rows["row"],
            "copies": member_rows["copies"],
            "groups": member_rows["groups"],
            "shingles": serialized,
        }

    schema = "node long, copies long, groups array<long>, shingles binary"
    shingle_sets = blocks.visit(
        members.withColumnRenamed("node", "row"), read_shingle_sets, schema
    )
    large_groups = (
        members.withColumn("group", explode("groups"))
        .groupBy("group")
        .agg(
            ceil(F.sum(col("n_shingles") + _PER_SET_OVERHEAD) / band_shingles).alias(
                "bands"
            )
        )
        .filter("bands > 1")
    )
    return (
        attach(
            shingle_sets.withColumn("group", explode("groups")),
            large_groups,
            ["group"],
            "left",
            spread=["node"],
        )
        .fillna({"bands": 1})
        .withColumn("band", pmod(xxhash64("node"), "bands"))
        .withColumn("other", explode(sequence(lit(0), col("bands") - 1)))
        .withColumns({"low": least("band", "other"), "high": greatest("band", "other")})
        .drop("bands", "other")
    )


def _join_tile(threshold: Fraction, tile: pa.Table) -> ColumnBatch:
    tile = tile.sort_by("node")
    group, low, high = (tile[name][0].as_py() for name in ("group", "low", "high"))
    sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
    tokens = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    bitmaps = build_token_bitmaps(tokens, sizes)

    # Similar sets usually share their minimum hash, so sorting by it places them close together in the tree.
    order = np.lexsort((sizes, tokens[np.cumsum(sizes) - sizes]))
    bands = {
        band: order[tile["band"].to_numpy()[order] == band] for band in (low, high)
    }
    pairs = [(order[:0], order[:0])]
    if all(map(len, bands.values())):
        trees = {
            band: build_tree(members, bitmaps, sizes) for band, members in bands.items()
        }
        # A pair can occur in several groups. Count its link only in the group with the smallest id.
        earlier_groups = [
            [group_id for group_id in groups if group_id < group]
            for groups in tile["groups"].to_pylist()
        ]
        earlier_bitmaps = build_token_bitmaps(
            np.array(
                [group_id for group_ids in earlier_groups for group_id in group_ids]
            ),
            np.array([*map(len, earlier_groups)]),
        )
        for left, right in find_similar_pairs(
            trees[low], trees[high], bitmaps, sizes, threshold
        ):
            is_new = ~(earlier_bitmaps[left] & earlier_bitmaps[right]).any(axis=1)
            pairs.append((left[is_new], right[is_new]))
    return summarise_links(
        tile["node"].to_numpy(),
        tile["copies"].to_numpy(),
        *map(np.concatenate, zip(*pairs)),
    )
