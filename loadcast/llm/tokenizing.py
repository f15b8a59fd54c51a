"""Tokenize documents with a ``tokenizers`` file and split the token ids into pieces that fit the sequence length."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loadcast.llm.corpus import (
    ColumnBatch,
    select_id_and_text,
    map_batches,
    split_batches_by_bytes,
)
from loadcast.llm.hashing import concat_ranges, get_bytes_and_offsets

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

# Bytes of text that share one word dictionary. Larger values raise the cache hit rate but need more memory per task.
_WORD_CACHE_BYTES = 48 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and return the pieces as ``PIECE_SCHEMA`` rows.

    Token ids are stored as little-endian unsigned 32-bit integers. Only documents longer than ``max_tokens`` are split,
    into full pieces and a remainder. ``start`` is the piece's token offset within its document. The tokenizer file is
    read on the driver and broadcast; the tokenizer adds no special tokens.

    Null or empty text produces only ``eos_id``. Rows with null or duplicate ids each produce their own pieces. Empty
    input produces empty output. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    use_word_cache = _is_plain_byte_level_bpe(json.loads(tokenizer_json))
    broadcast_json = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(broadcast_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder = _CachingWordEncoder(tokenizer) if use_word_cache else None
        for batch in split_batches_by_bytes(batches, max_bytes=_WORD_CACHE_BYTES):
            slices = list(split_batches_by_bytes([batch]))
            text_slices = [rows["text"] for rows in slices]
            encoded = (
                encoder.encode(text_slices)
                if encoder
                else (_encode(tokenizer, texts.to_pylist()) for texts in text_slices)
            )
            for rows, (ids, offsets) in zip(slices, encoded):
                yield _split_into_pieces(
                    rows["doc_id"],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_tokens,
                )

    return map_batches(
        select_id_and_text(documents, id_column, text_column), tokenize, PIECE_SCHEMA
    )


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> ColumnBatch:
    piece_counts = -(-token_counts // max_tokens)
    doc_idx = np.repeat(np.arange(len(doc_ids)), piece_counts)
    start = concat_ranges(np.zeros_like(piece_counts), piece_counts, max_tokens)
    length = np.minimum(token_counts[doc_idx] - start, max_tokens)
    metadata = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": token_counts[doc_idx],
    }
    return {
        **metadata,
        "ids": _to_binary_array(
            token_ids.astype("<u4"), _lengths_to_offsets(length) * 4
        ),
    }


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and each text's start offset, ending with the total length."""
    ids = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
        for text in texts
    ]
    return np.concatenate([np.empty(0, np.uint32), *ids]), _lengths_to_offsets(
        np.array([*map(len, ids)])
    )


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer is a plain byte-level BPE, where no token spans a word and the following space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex"),
            pre_tokenizer.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "unk_token",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                ),
            )
        )
        and not config["normalizer"]
        and all(
            token["content"].isascii() and " " not in token["content"]
            for token in added_tokens
        )
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
    )


class _CachingWordEncoder:
    """Produces the same ids as :func:`_encode` several times faster by tokenizing each distinct word only once."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so a token's string length is its length in bytes.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]

    def encode(self, slices: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the token ids and offsets for each slice of texts. All slices share one word dictionary."""
        words, word_offsets_by_slice = zip(*map(self._split, slices))
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        del words
        (ids, offsets), remaining = (
            self._encode_words(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        for word_offsets in word_offsets_by_slice:
            word_idx, remaining = np.split(remaining, word_offsets[-1:])
            token_counts = offsets[word_idx + 1] - offsets[word_idx]
            yield ids[
                concat_ranges(offsets[word_idx], token_counts)
            ], _lengths_to_offsets(token_counts)[word_offsets]

    @staticmethod
    def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, text_starts = get_bytes_and_offsets(texts)
        # A space next to a printable ASCII character always starts a token. Other neighbours might be whitespace.
        is_printable = data - 33 < 94
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[text_starts] = True
        boundaries[1:-2] |= (data[1:-1] == 32) & (
            is_printable[:-2] | is_printable[2:] & ~boundaries[2:-1]
        )
        boundaries = np.flatnonzero(boundaries)
        return _to_binary_array(data, boundaries), boundaries.searchsorted(text_starts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words and each word's offset into them.

        Consecutive words are encoded as one text wherever a token boundary between them is guaranteed. The per-word
        offsets are then recovered from the tokens' byte lengths.
        """
        data, starts = get_bytes_and_offsets(words)
        inner_starts = starts[1:-1]
        has_second_byte = np.diff(starts)[1:] > 1
        next_to_printable = (data[inner_starts - 1] - 33 < 94) | has_second_byte & (
            data.take(inner_starts + 1, mode="clip") - 33 < 94
        )
        is_run_start = (data[inner_starts] != 32) | ~next_to_printable
        is_run_start[::256] = True
        runs = _to_binary_array(
            data, np.concatenate([[0], inner_starts[is_run_start], starts[-1:]])
        )
        ids, _ = _encode(self._tokenizer, runs.cast(pa.string()).to_pylist())
        return ids, _lengths_to_offsets(self._token_bytes[ids]).searchsorted(starts)
