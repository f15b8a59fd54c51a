"""Tests for byte- and word-level substring deduplication and the underlying data structures."""

import hashlib
from collections import Counter
from itertools import groupby
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadcast.llm import excerpts, queries, queries_sql
from loadcast.llm.substring_dedup import remove_repeated_words
from loadcast.llm.suffix_automaton import build_automaton, matching_statistics
from loadcast.llm.suffix_dedup import remove_repeated_bytes
from loadcast.llm.suffix_sort import deep_shallow_sort
from tests.llm.made_up import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)


def make_corpus():
    base = make_text("base", 400)
    passage = make_text("passage", 60)
    line = make_text("line", 22)
    texts = [apply_random_edits(base, seed, seed % 5) for seed in range(12)]
    texts += [
        f"{make_text(n, 40)} {passage}\n{make_text(n + 100, 40)} {line} {make_text(n % 7, 35)}"
        for n in range(30)
    ]
    texts += [
        "ab " * 300,
        "ab " * 70,
        "z" * 200,
        "y" * 201,
        f"{make_text('twice', 60)} | {make_text('twice', 60)}",
    ]
    texts += [
        passage.replace(" ", " \t"),
        make_text("edge", 49),
        make_text("edge", 50),
        f"x {make_text('edge', 50)} y",
    ]
    counter_text = "".join(f"{n:03}-" for n in range(200))
    texts += [
        f"a{counter_text[:199]}b",
        f"c{counter_text[:199]}d",
        f"e{counter_text[300:500]}f",
        f"g{counter_text[300:500]}h",
    ]
    return [
        *zip(range(len(texts), 0, -1), texts),
        *make_edge_case_rows(),
        (9010, make_text("repeated", 80)),
    ]


def mask_to_spans(removal_mask):
    spans, end = [], 0
    for is_removed, run in groupby(removal_mask):
        start, end = end, end + len(list(run))
        spans += [(start, end)] * is_removed
    return spans


def remove_repeated_windows(tokens, window_size, is_duplicate):
    removal_mask = [False] * len(tokens)
    for start in range(len(tokens) - window_size + 1):
        if is_duplicate(tokens[start : start + window_size]):
            removal_mask[start : start + window_size] = [True] * window_size
    return mask_to_spans(removal_mask), [
        token for token, is_removed in zip(tokens, removal_mask) if not is_removed
    ]


def brute_force_byte_dedup(rows):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[start : start + 200]
        for _, text in texts
        for start in range(len(text) - 199)
    )
    for doc_id, text in texts:
        spans, remaining_bytes = remove_repeated_windows(
            text, 200, lambda window: window_counts[window] > 1
        )
        yield doc_id, len(text), spans, bytes(remaining_bytes)


def brute_force_word_dedup(rows):
    documents = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_window = {}
    for doc_id, words in sorted(row for row in documents if row[0] is not None):
        for start in range(len(words) - 49):
            first_doc_by_window.setdefault(words[start : start + 50], doc_id)
    for doc_id, words in documents:
        yield doc_id, len(words), *remove_repeated_windows(
            words,
            50,
            lambda window: doc_id is not None and first_doc_by_window[window] < doc_id,
        )


@pytest.mark.parametrize("max_suffixes", [16_384, 8])
def test_removed_bytes_match_brute_force(spark, max_suffixes):
    actual = remove_repeated_bytes(
        make_documents_df(spark, make_corpus()), max_suffixes=max_suffixes
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, [*map(tuple, row.spans)], bytes(row.kept))
        for row in actual
    ]
    assert_rows_equal(actual, brute_force_byte_dedup(make_corpus()))


@pytest.mark.parametrize(
    "limits", [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 0, "shard_excerpts": 8}]
)
def test_removed_words_match_brute_force(spark, limits):
    actual = remove_repeated_words(
        make_documents_df(spark, make_corpus()), **limits
    ).collect()
    assert {row.text for row in actual if not row.spans} <= {
        text or "" for _, text in make_corpus()
    }
    actual = [
        (row.doc_id, row.n_words, [*map(tuple, row.spans)], row.text.encode().split())
        for row in actual
    ]
    assert_rows_equal(actual, brute_force_word_dedup(make_corpus()))


def test_large_duplicate_group_is_resolved_before_shuffle(spark):
    rows = [(doc_id, make_text("copied", 300)) for doc_id in range(400)]
    with patch.object(excerpts, "look_up", wraps=excerpts.look_up) as lookup_spy:
        actual = remove_repeated_words(
            make_documents_df(spark, rows), broadcast_bytes=0, shard_excerpts=64
        ).collect()
    assert {row.doc_id: [*map(tuple, row.spans)] for row in actual} == {
        n: [(0, 300)] * (n > 0) for n in range(400)
    }
    assert 0 < lookup_spy.call_args.args[0].count() < len(rows)


def test_byte_checksums_match_brute_force_on_sample_data(spark, tiny_dir):
    rows = zip(
        *pq.read_table(f"{tiny_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_byte_dedup(rows)
    ]
    assert_rows_equal(queries.repeated_bytes(spark, tiny_dir).collect(), expected)


def test_word_checksums_match_sql_on_sample_data(spark, sample_dir, sql_over_documents):
    expected = sql_over_documents(sample_dir, queries_sql.REPEATED_PASSAGES)
    assert_rows_equal(queries.repeated_passages(spark, sample_dir).collect(), expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows_and_uses_bucketed_scan(spark, remove):
    result_df = remove(make_documents_df(spark, []))
    assert "Bucketed: true" in result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.collect() == [] and not spark.catalog.listTables(
        pattern="loadcast_*"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=40),
    st.integers(0, 40),
)
def test_deep_shallow_sort_matches_builtin_sort(tails, prefix_length):
    suffixes = [b"a" * prefix_length + tail for tail in tails] + tails
    assert [suffixes[i] for i in deep_shallow_sort(suffixes)] == sorted(suffixes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=12), max_size=5),
    st.text("abc", max_size=15),
    st.integers(0, 5),
)
def test_matching_statistics_count_earlier_documents_only(passages, text, doc_id):
    automaton = build_automaton(
        (i, " ".join(passage).encode()) for i, passage in enumerate(passages)
    )
    earlier_text = "|".join(passages[:doc_id])
    expected_lengths = [
        max(n for n in range(end + 1) if text[end - n : end] in earlier_text)
        for end in range(1, len(text) + 1)
    ]
    assert (
        matching_statistics(automaton, " ".join(text).encode().split(), doc_id)
        == expected_lengths
    )
