"""Remove long word sequences that occur in an earlier document, using suffix automata over a sharded reference.

The reference is the part of the corpus that may contain duplicates: the excerpts around repeated anchors (see
:mod:`loadcast.llm.excerpts`), each tagged with the smallest document id that contains it. It is split into shards with
one automaton each. Text is streamed through the automata to compute matching statistics, and maximal matches that meet
the length threshold are removed.

If the measured size of the reference is within the broadcast threshold, it is broadcast and whole documents are matched
without a shuffle. A larger reference cannot be broadcast, and matching every document against every shard would take
quadratic time. In that case it is partitioned by anchor, so each excerpt is shuffled to the one automaton it needs.
Both strategies give the same result.
"""

from collections.abc import Iterable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, octet_length, regexp_replace, trim

from loadcast.llm.blocks import BlockStore
from loadcast.llm.corpus import ColumnBatch, select_id_and_text, split_batches_by_bytes
from loadcast.llm.excerpts import (
    SPAN_ARRAY_TYPE,
    SPAN_SCHEMA,
    RepeatSearch,
    TokenizedTexts,
    complement_spans,
    merge_spans,
    find_repeated_spans,
    find_candidate_excerpts,
    group_spans_by_row,
)
from loadcast.llm.hashing import split_words
from loadcast.llm.suffix_automaton import (
    Automaton,
    build_automaton,
    matching_statistics,
)


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_excerpts: int = 1024,
    broadcast_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the maximal removed word ``spans`` and the remaining ``text`` for each row.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``min_words``
    consecutive words that also occur in the original text of a row with a smaller id. The remaining text keeps its
    whitespace, and each interior removed span is replaced by one space. Automata are broadcast only if the total size
    of the excerpts is at most ``broadcast_bytes``.

    Null text is treated as empty, and long texts are not truncated. Rows with the same id, such as duplicate rows, are
    not deduplicated against each other. Rows with a null id are left unchanged and do not affect other rows. Empty
    input gives empty output. Other columns are ignored.
    """
    match_shard = partial(_match_shard, min_words)
    search = RepeatSearch(
        min_words,
        (min_words + 2) // 3,
        shard_excerpts,
        _tokenize_words,
        match_shard,
        _decode_normalised_text,
        "doc_id > first_id",
    )
    blocks = BlockStore(select_id_and_text(documents, id_column, text_column))
    excerpts = find_candidate_excerpts(blocks, search).filter(isnotnull("doc_id"))
    if (
        excerpts.agg(F.sum(octet_length("content"))).first()[0] or 0
    ) <= broadcast_bytes:
        spans = _match_broadcast(blocks, excerpts, min_words, shard_excerpts)
    else:
        spans = find_repeated_spans(excerpts, search)
    return blocks.visit(
        spans,
        _remove_spans,
        f"doc_id long, n_words long, spans {SPAN_ARRAY_TYPE}, text string",
    )


def _tokenize_words(texts: pa.Array) -> TokenizedTexts:
    words = split_words(texts)

    def get_byte_range(
        text: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            words.starts[start] - words.text_starts[text],
            words.ends[stop - 1] - words.text_starts[text],
        )

    return TokenizedTexts(words.hashes, words.offsets, get_byte_range)


def _decode_normalised_text(content: str) -> Column:
    return normalise_whitespace(col(content).cast("string"))


def _find_long_matches(
    automaton: Automaton, min_words: int, text: bytes, doc_id: int
) -> list[tuple[int, int]]:
    match_lengths = matching_statistics(automaton, text.split(), doc_id)
    candidates = enumerate(zip(match_lengths, [*match_lengths[1:], 0]), 1)
    return merge_spans(
        (end - length, end)
        for end, (length, next_length) in candidates
        if next_length <= length >= min_words
    )


def _spans_to_columns(spans: Iterable[tuple[int, int, int]]) -> ColumnBatch:
    return dict(
        zip(("row", "start", "end"), np.array([*spans], np.int64).reshape(-1, 3).T)
    )


def _match_broadcast(
    blocks: BlockStore, excerpts: DataFrame, min_words: int, shard_excerpts: int
) -> DataFrame:
    first_occurrences = excerpts.groupBy("content").agg(F.min("doc_id")).collect()
    reference = [(doc_id, bytes(content)) for content, doc_id in first_occurrences]
    shards = (
        reference[offset : offset + shard_excerpts]
        for offset in range(0, len(reference), shard_excerpts)
    )
    automata = excerpts.sparkSession.sparkContext.broadcast(
        [*map(build_automaton, shards)]
    )

    def match_documents(block: pa.Table, candidates: pa.Table) -> ColumnBatch:
        documents = block.filter(
            pc.is_in(block["row"], candidates["row"].combine_chunks())
        )
        texts = documents["text"].cast(pa.binary()).to_pylist()
        return _spans_to_columns(
            (row, start, end)
            for row, doc_id, text in zip(
                documents["row"].to_pylist(), documents["doc_id"].to_pylist(), texts
            )
            for automaton in automata.value
            for start, end in _find_long_matches(automaton, min_words, text, doc_id)
        )

    return blocks.visit(excerpts.select("row"), match_documents, SPAN_SCHEMA)


def _match_shard(min_words: int, excerpts: pa.Table) -> ColumnBatch:
    """Match the excerpts of one shard of anchors against an automaton built from the same excerpts.

    For each anchor, the last document cannot be a source and the first cannot be a duplicate. Skipping them halves
    the work.
    """
    doc_ids = excerpts["doc_id"].to_numpy()
    _, group_starts, group_ids = np.unique(
        excerpts["key"].to_numpy(), return_index=True, return_inverse=True
    )
    sources = excerpts.filter(
        doc_ids < np.maximum.reduceat(doc_ids, group_starts)[group_ids]
    ).sort_by([("doc_id", "descending")])
    min_id_by_content = dict(
        zip(sources["content"].to_pylist(), sources["doc_id"].to_pylist())
    )
    find_matches = cache(
        partial(
            _find_long_matches,
            build_automaton(zip(min_id_by_content.values(), min_id_by_content)),
            min_words,
        )
    )
    candidates = excerpts.filter(
        doc_ids > np.minimum.reduceat(doc_ids, group_starts)[group_ids]
    )
    return _spans_to_columns(
        (row, offset + start, offset + end)
        for row, offset, content, doc_id in zip(
            *candidates.select(["row", "start", "content", "doc_id"])
            .to_pydict()
            .values()
        )
        for start, end in find_matches(content, doc_id)
    )


def _remove_spans(block: pa.Table, matches: pa.Table) -> ColumnBatch:
    spans = group_spans_by_row(block, matches)
    word_counts = []
    output_texts = []
    for batch in split_batches_by_bytes(block.to_batches()):
        words = split_words(batch["text"])
        for i, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            first_word, stop_word = words.offsets[i : i + 2].tolist()
            if row_spans := spans[len(output_texts)]:
                starts, ends, kept_spans = (
                    words.starts[first_word:],
                    words.ends[first_word:],
                    complement_spans(row_spans, stop_word - first_word),
                )
                text = b" ".join(
                    words.data[starts[start] : ends[end - 1]]
                    for start, end in kept_spans
                )
            word_counts.append(stop_word - first_word)
            output_texts.append(text)
    return {
        "doc_id": block["doc_id"],
        "n_words": word_counts,
        "spans": spans,
        "text": output_texts,
    }
