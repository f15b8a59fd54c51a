"""Co-locate identical text windows in tasks of bounded size. Shared by the two operators that remove repeated text.

A window's *anchor* is its minimizer, the fixed-length n-gram with the smallest hash, so identical windows have the same
anchor at the same offset. Consecutive windows that share an anchor form an *excerpt*, and each window belongs to
exactly one. Only excerpts whose anchor occurs more than once are extracted and shuffled, keyed by anchor. An anchor
with too many excerpts is *skewed*: its distinct excerpts are processed recursively as a new corpus with longer anchors.
The recursion ends at the latest when the anchor covers the whole window, so no window is ever skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from loadcast.llm.blocks import BlockStore, build_key_count_lookup
from loadcast.llm.corpus import (
    ColumnBatch,
    ddl_to_arrow_schema,
    to_list_array,
    map_batches,
    split_batches_by_bytes,
)
from loadcast.llm.hashing import hash_ngrams
from loadcast.operators.joins import attach, join_large, look_up
from loadcast.sources.workspace import materialize, stage

SPAN_SCHEMA = "row long, start long, end long"
SPAN_ARRAY_TYPE = "array<struct<start: long, end: long>>"

_OCCURRENCE_SCHEMA = "row long, doc_id long, start long, length long, content binary"
_EXCERPT_FIELDS = ("key", "start", "length", "anchor_at", "first_byte", "stop_byte")
_POSITION_MASK = np.uint64(2**32 - 1)


class TokenizedTexts(NamedTuple):
    """A flat array of tokens (bytes or word hashes) in which text ``t`` occupies ``offsets[t]:offsets[t + 1]``.

    ``byte_range(t, start, stop)`` maps the token ranges ``start:stop`` of the array to byte ranges within texts ``t``.
    """

    values: np.ndarray
    offsets: np.ndarray
    byte_range: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ]


@dataclass(frozen=True)
class RepeatSearch:
    """Parameters and callbacks for a repeated-text search.

    ``solve`` receives all excerpts for a set of anchors (fewer than ``2 * max_excerpts`` rows) and returns their
    repeated spans. ``canonical`` normalises text so that identical token sequences compare equal. ``is_repeat`` is a
    SQL predicate over an excerpt's ``doc_id``, its number of identical ``copies`` and their smallest id ``first_id``,
    which is true if those copies alone make the excerpt a repeat. It must hold from the third copy onwards whenever
    ``doc_id`` is greater than ``first_id``, because such copies may be left out of the count.
    """

    window: int
    anchor: int
    max_excerpts: int
    units: Callable[[pa.Array], TokenizedTexts]
    solve: Callable[[pa.Table], ColumnBatch]
    canonical: Callable[[str], Column]
    is_repeat: str

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window or self.max_excerpts < 2:
            raise ValueError(
                "A window needs one unit at least, and a task two excerpts"
            )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split texts into excerpts. Return their text indices and a matrix with a row per ``_EXCERPT_FIELDS`` item."""
        values, offsets, byte_range = self.units(texts)
        if len(values) < self.window:
            return np.empty(0, np.int64), np.empty((len(_EXCERPT_FIELDS), 0), np.int64)
        keys = hash_ngrams(values, self.anchor)
        minimizers = (keys & ~_POSITION_MASK) | np.arange(len(keys), dtype=np.uint64)
        covered = 1
        ngrams_per_window = self.window - self.anchor + 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        run_bounds = np.flatnonzero(
            np.concatenate([[True], minimizers[1:] != minimizers[:-1], [True]])
        )
        anchors = (minimizers[run_bounds[:-1]] & _POSITION_MASK).astype(np.int64)
        text_indices = offsets.searchsorted(anchors, "right") - 1
        start = np.maximum(run_bounds[:-1], offsets[text_indices])
        stop = np.minimum(run_bounds[1:] - 1 + self.window, offsets[text_indices + 1])
        anchors, text_indices, start, stop = (
            column[stop - start >= self.window]
            for column in (anchors, text_indices, start, stop)
        )
        fields = [
            keys[anchors].view(np.int64),
            start - offsets[text_indices],
            stop - start,
            anchors - start,
        ]
        return text_indices, np.stack([*fields, *byte_range(text_indices, start, stop)])


def find_candidate_excerpts(blocks: BlockStore, search: RepeatSearch) -> DataFrame:
    """Return the excerpts whose anchor ``key`` occurs more than once, with their ``row``, ``doc_id`` and ``content``.

    ``start``, ``length`` and the anchor offset ``anchor_at`` are measured in tokens.
    """
    repeated = blocks.repeated_keys(lambda texts: search.cut(texts)[1][0])
    fields = ", ".join(f"{name}: long" for name in _EXCERPT_FIELDS)
    schema = f"row long, doc_id long, text binary, cuts array<struct<{fields}>>"
    marked = blocks.visit(repeated, partial(_mark_excerpts, search), schema)
    content = expr("substring(text, first_byte + 1, stop_byte - first_byte)")
    excerpts = marked.select("row", "doc_id", "text", inline("cuts"))
    return stage(
        excerpts.withColumn("content", content).drop("text", "first_byte", "stop_byte")
    )


def _mark_excerpts(
    search: RepeatSearch, block: pa.Table, repeated: pa.Table
) -> ColumnBatch:
    get_key_counts = build_key_count_lookup(repeated)
    excerpts = []
    counts = []
    for batch in split_batches_by_bytes(block.to_batches()):
        text_indices, fields = search.cut(batch["text"])
        is_repeated = get_key_counts(fields[0]) > 1
        excerpts.append(fields[:, is_repeated])
        counts.append(np.bincount(text_indices[is_repeated], minlength=len(batch)))
    counts = np.concatenate(counts)
    marked = block.filter(counts > 0)
    excerpts = to_list_array(
        pa.StructArray.from_arrays(
            list(np.concatenate(excerpts, axis=1)), _EXCERPT_FIELDS
        ),
        counts[counts > 0],
    )
    return {
        "row": marked["row"],
        "doc_id": marked["doc_id"],
        "text": marked["text"],
        "cuts": excerpts,
    }


def find_repeated_spans(excerpts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return possibly overlapping spans (``SPAN_SCHEMA``) whose union is exactly the excerpts' repeated windows."""
    skewed_keys = materialize(
        excerpts.groupBy("key").count().filter(col("count") > search.max_excerpts)
    )
    if not skewed_keys.count():
        return _solve_by_anchor(excerpts, search)
    flagged = attach(excerpts, skewed_keys, ["key"], "left", spread=["row", "start"])
    spans = _solve_by_anchor(flagged.filter(isnull("count")).drop("count"), search)
    return spans.unionByName(
        _solve_skewed_anchors(flagged.filter(isnotnull("count")), search)
    )


def _solve_by_anchor(excerpts: DataFrame, search: RepeatSearch) -> DataFrame:
    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        return map(search.solve, _rebatch_by_key(batches, search.max_excerpts))

    return map_batches(
        excerpts.repartition("key").sortWithinPartitions("key"),
        solve_partition,
        SPAN_SCHEMA,
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``max_rows / 2`` rows, never splitting a key."""
    target_rows, buffer = max_rows // 2, None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*buffer.to_batches(), batch] if buffer else [batch]
        )
        while len(buffer) > target_rows:
            keys = buffer["key"].to_numpy()
            stop = keys.searchsorted(keys[target_rows - 1], "right")
            if stop == len(buffer):
                break
            yield buffer.slice(0, stop)
            buffer = buffer.slice(stop)
    if buffer:
        yield buffer


def _resolve_duplicate_excerpts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Pass through the first copies of each excerpt in a batch and resolve the later copies locally.

    Later copies are repeats regardless of the rest of the corpus. They are emitted as spans with null ``content``,
    merged where they overlap within a text.
    """
    for batch in filter(len, batches):
        content_ids = batch["content"].dictionary_encode().indices.to_numpy()
        doc_ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
        order = np.lexsort((doc_ids, content_ids))
        group_starts = content_ids[order].searchsorted(content_ids[order])
        is_repeat = (np.arange(len(order)) >= group_starts + 2) & (
            doc_ids[order] > doc_ids[order][group_starts]
        )
        yield dict(zip(batch.column_names, batch.take(order[~is_repeat]).columns))
        if is_repeat.any():
            repeats = batch.drop_columns("content").take(order[is_repeat])
            repeats = repeats.sort_by([("row", "ascending"), ("start", "ascending")])
            row, start, length = (
                repeats[name].to_numpy() for name in ("row", "start", "length")
            )
            end = start + length
            run_starts = np.flatnonzero(
                np.concatenate([[True], (row[1:] != row[:-1]) | (start[1:] > end[:-1])])
            )
            merged_spans = dict(
                zip(repeats.column_names, repeats.take(run_starts).columns)
            )
            lengths = np.maximum.reduceat(end, run_starts) - start[run_starts]
            yield merged_spans | {
                "length": lengths,
                "content": pa.nulls(len(run_starts), pa.binary()),
            }


def _solve_skewed_anchors(excerpts: DataFrame, search: RepeatSearch) -> DataFrame:
    reduced = stage(
        map_batches(
            excerpts.select(*ddl_to_arrow_schema(_OCCURRENCE_SCHEMA).names),
            _resolve_duplicate_excerpts,
            _OCCURRENCE_SCHEMA,
        )
    )
    resolved_spans = reduced.filter(isnull("content")).selectExpr(
        "row", "start", "start + length AS `end`"
    )
    occurrences = reduced.filter(isnotnull("content")).withColumn(
        "text", search.canonical("content")
    )
    distinct = BlockStore(
        occurrences.groupBy("text").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    refined_search = replace(
        search, anchor=search.window - (search.window - search.anchor) // 13
    )
    inner_spans = find_repeated_spans(
        find_candidate_excerpts(distinct, refined_search), refined_search
    )
    # Every window of an excerpt contains its anchor, so the repeated windows form a single span.
    inner_spans = inner_spans.groupBy("row").agg(
        struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )

    digest = unhex(sha2("text", 256)).alias("digest")
    excerpt_lookup = distinct.rows.select(
        "row", digest, "copies", col("doc_id").alias("first_id")
    )
    excerpt_lookup = join_large(excerpt_lookup, inner_spans, ["row"], "left").drop(
        "row"
    )
    occurrences = occurrences.select(
        digest, "row", "doc_id", col("start").alias("at"), "length"
    )
    full_span = struct(lit(0).cast("long").alias("start"), col("length").alias("end"))
    return (
        look_up(occurrences, excerpt_lookup, ["digest"], ["row", "at"], "inner")
        .withColumn(
            "span", when(expr(search.is_repeat), full_span).otherwise(col("span"))
        )
        .filter(isnotnull("span"))
        .selectExpr("row", "at + span.start AS start", "at + span.`end` AS `end`")
        .unionByName(resolved_spans)
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged = []
    for start, end in spans:
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def group_spans_by_row(block: pa.Table, spans: pa.Table) -> list[list[tuple[int, int]]]:
    """Return the sorted, merged spans for each row of a block."""
    spans = spans.sort_by([("row", "ascending"), ("start", "ascending")])
    rows, starts, ends = (spans[name].to_numpy() for name in ("row", "start", "end"))
    bounds = (
        rows.searchsorted(block["row"].to_numpy(), side).tolist()
        for side in ("left", "right")
    )
    return [
        merge_spans(zip(starts[lo:hi].tolist(), ends[lo:hi].tolist()))
        for lo, hi in zip(*bounds)
    ]


def complement_spans(
    spans: list[tuple[int, int]], length: int
) -> list[tuple[int, int]]:
    """Return the ranges of ``0:length`` not covered by ``spans``, which must be sorted and merged."""
    boundaries = [0, *(boundary for span in spans for boundary in span), length]
    return [
        (start, end)
        for start, end in zip(boundaries[0::2], boundaries[1::2])
        if start < end
    ]
