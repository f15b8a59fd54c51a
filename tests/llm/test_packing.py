import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from loadcast.llm import queries
from loadcast.llm.cutting_stock import plan_patterns, solve_lp_relaxation
from loadcast.llm.packing import assemble_sequences, pack_pieces
from loadcast.llm.tokenizing import (
    _CachingWordEncoder,
    tokenize_into_pieces,
    resolve_tokenizer_path,
)
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    make_text,
    assert_rows_equal,
)

FRAGMENTS = [*"  a1'sé\n\t\u00a0\u2003\x85😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def word_encoder(tokenizer):
    return _CachingWordEncoder(tokenizer)


def compute_expected_chunks(tokenizer, rows, chunk_size):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield from (
            (doc_id, start, len(ids), ids[start : start + chunk_size].tobytes())
            for start in range(0, len(ids), chunk_size)
        )


def get_sequence_lengths(pieces):
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@pytest.mark.parametrize("vocabulary", [queries.VOCABULARY_FILE, "word_bpe_49k.json"])
def test_packed_sequences_round_trip_every_document(spark, vocabulary):
    rows = [
        *((seed, make_text(seed, seed)) for seed in range(120)),
        *make_edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, rows), resolve_tokenizer_path(vocabulary), 1, 256
        ),
        256,
    ).cache()
    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df, 7, 256).collect()
    }
    pieces = packed_df.collect()
    packed_df.unpersist()
    actual = [
        (
            row.doc_id,
            row.start,
            row.doc_tokens,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    ]
    assert_rows_equal(
        actual,
        compute_expected_chunks(
            Tokenizer.from_file(resolve_tokenizer_path(vocabulary)), rows, 256
        ),
    )
    for sequence_id, length in enumerate(get_sequence_lengths(pieces)):
        assert 0 < length <= 256 and sequences[sequence_id][
            4 * length :
        ] == b"\7\0\0\0" * (256 - length)


def test_packs_sample_data_with_little_padding(spark, sample_dir, tokenizer):
    pieces = queries.packing_layout(spark, sample_dir).collect()
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in compute_expected_chunks(tokenizer, rows, 2048)
    ]
    assert_rows_equal(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
            for piece in pieces
        ],
        expected,
    )
    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and np.mean(lengths) > 0.99 * 2048


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.tokenize_with_checksums(make_documents_df(spark, []))
        ).collect()
        == []
    )


def test_oversized_or_null_piece_length_raises(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, 2049), (2, 0, None)], "doc_id long, start long, length long"
            )
        )


def test_column_generation_reaches_optimum_of_textbook_problem():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    assert solve_lp_relaxation(lengths, demand, 100, max_columns=0)[1].sum() > 480
    assert solve_lp_relaxation(lengths, demand, 100)[1].sum() == pytest.approx(452.25)
    assert sum(
        plan_patterns(dict(zip(lengths, demand * 10**8)), 100).values()
    ) == pytest.approx(452.25e8)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 500)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern, count in plan_patterns(histogram, 40).items():
        assert sum(pattern) <= 40
        assigned_counts.update(pattern * count)
    assert assigned_counts == histogram


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_word_encoder_matches_tokenizer_ids(tokenizer, word_encoder, texts):
    encoded = word_encoder.encode([pa.array(texts)[:2], pa.array(texts)[2:]])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist()
        for ids, offsets in encoded
        for start, end in pairwise(offsets)
    ] == expected
