"""Remove long duplicate byte strings from a corpus, using suffix arrays built with deep-shallow sorting.

The suffix arrays are sparse and partitioned. Only suffixes that start at a repeated anchor are sorted (see
:mod:`loadcast.llm.excerpts`), and all suffixes with the same anchor are shuffled to the same task. The task sorts them
twice: forwards and backwards from the anchor. A window that starts ``d`` bytes before its anchor is a duplicate if and
only if another occurrence matches ``d`` bytes backwards and the rest forwards, which is read from the two longest
common prefix (LCP) arrays.
"""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loadcast.llm.blocks import BlockStore
from loadcast.llm.corpus import ColumnBatch, select_id_and_text
from loadcast.llm.excerpts import (
    SPAN_ARRAY_TYPE,
    RepeatSearch,
    TokenizedTexts,
    complement_spans,
    find_repeated_spans,
    find_candidate_excerpts,
    group_spans_by_row,
)
from loadcast.llm.hashing import get_bytes_and_offsets
from loadcast.llm.suffix_sort import common_prefix_length, deep_shallow_sort


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_suffixes: int = 16_384,
) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes`` bytes from each document.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal removed byte ``spans`` and the remaining bytes
    in ``kept``.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs at any other position in the
    input, in the same text or another, overlapping or not. All occurrences are removed, so no tie-breaking is needed
    and duplicate rows are all emptied. Spans may split a multi-byte character, which is why ``kept`` is binary. A task
    sorts fewer than ``2 * max_suffixes`` suffixes at once.

    Null text is treated as empty. Texts shorter than ``min_bytes`` are unchanged, and long texts are read in full. Ids
    may be null and do not affect deduplication. Empty input produces empty output. Other columns are ignored.
    """
    find_windows = partial(_find_repeated_windows, min_bytes)
    search = RepeatSearch(
        min_bytes,
        (min_bytes + 2) // 3,
        max_suffixes,
        _tokenize_bytes,
        find_windows,
        col,
        "copies > 1",
    )
    blocks = BlockStore(select_id_and_text(documents, id_column, text_column))
    spans = find_repeated_spans(find_candidate_excerpts(blocks, search), search)
    return blocks.visit(
        spans,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {SPAN_ARRAY_TYPE}, kept binary",
    )


def _tokenize_bytes(texts: pa.Array) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    return TokenizedTexts(
        data,
        offsets,
        lambda text_idx, start, stop: (
            start - offsets[text_idx],
            stop - offsets[text_idx],
        ),
    )


def _build_suffix_and_lcp_arrays(
    suffixes: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (each suffix's common prefix length with its predecessor)."""
    order = deep_shallow_sort(suffixes)
    lcp = [
        common_prefix_length(suffixes[prev], suffixes[curr])
        for prev, curr in pairwise(order)
    ]
    return np.array(order), np.array([0, *lcp])


def _find_repeated_windows(window_size: int, excerpts: pa.Table) -> ColumnBatch:
    """Return the span covered by each excerpt's repeated windows. All contain the anchor, so they form one span."""
    contents = excerpts["content"].to_pylist()
    anchors = excerpts["anchor_at"].to_numpy()
    forward_sa, forward_lcp = _build_suffix_and_lcp_arrays(
        [content[pos:] for content, pos in zip(contents, anchors.tolist())]
    )
    backward_sa, backward_lcp = _build_suffix_and_lcp_arrays(
        [content[:pos][::-1] for content, pos in zip(contents, anchors.tolist())]
    )
    backward_rank = np.argsort(backward_sa)[forward_sa]

    # Min and max distance from a repeated window's start to the anchor, per excerpt in forward suffix array order.
    min_offset = np.full(len(forward_sa), window_size)
    max_offset = np.full(len(forward_sa), -1)
    for offset in range(anchors.max() + 1):
        interval_keys = (
            np.cumsum(forward_lcp < window_size - offset) << 32
            | np.cumsum(backward_lcp < offset)[backward_rank]
        )
        order = np.argsort(interval_keys, kind="stable")
        duplicate_idx = np.flatnonzero(np.diff(interval_keys[order]) == 0)
        repeated = order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
        min_offset[repeated], max_offset[repeated] = (
            np.minimum(min_offset[repeated], offset),
            offset,
        )

    has_repeat = max_offset >= 0
    rows = excerpts["row"].to_numpy()[forward_sa]
    anchor_pos = (excerpts["start"].to_numpy() + anchors)[forward_sa]
    return {
        "row": rows[has_repeat],
        "start": (anchor_pos - max_offset)[has_repeat],
        "end": (anchor_pos - min_offset + window_size)[has_repeat],
    }


def _remove_spans(block: pa.Table, repeated_spans: pa.Table) -> ColumnBatch:
    texts = block["text"].cast(pa.binary()).to_pylist()
    spans = group_spans_by_row(block, repeated_spans)
    deduplicated = [
        b"".join(text[slice(*span)] for span in complement_spans(row_spans, len(text)))
        for text, row_spans in zip(texts, spans)
    ]
    return {
        "doc_id": block["doc_id"],
        "n_bytes": [*map(len, texts)],
        "spans": spans,
        "kept": deduplicated,
    }
