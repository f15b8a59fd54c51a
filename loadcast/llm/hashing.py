"""Vectorised tokenisation and 64-bit hashing of words and n-grams. Hashes are deterministic across machines."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


class HashedWords(NamedTuple):
    """Word hashes and byte offsets for a batch of texts.

    Text ``t`` contains the words ``offsets[t]:offsets[t + 1]``, and word ``w`` is ``data[starts[w]:ends[w]]``.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST)
    values ^= values >> 27
    values *= np.uint64(_SECOND)
    values ^= values >> 31
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges ``start, start + step, ...`` of ``length`` elements for each ``(start, length)`` pair."""
    return (
        np.repeat(starts - (np.cumsum(lengths) - lengths) * step, lengths)
        + np.arange(lengths.sum()) * step
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length. Nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data != 32) & (data - 9 > 4)


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to letters or digits.

    All non-ASCII characters count, except the punctuation and symbol ranges U+0080 to U+00BF and U+2000 to U+2FFF.
    """
    mask = ((data | 32) - 97 < 26) | (data - 48 < 10) | (data > 127)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
            False,
            mode="clip",
        )
    return mask


def split_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space
) -> HashedWords:
    """Split texts into words and hash them. A word is a maximal run of bytes for which ``is_word_byte`` is true."""
    data, text_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()

    # Hash each word in 8-byte chunks, mixing each chunk with its distance from the end of the word.
    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = concat_ranges(starts, n_chunks, 8)
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    chunk_hashes = mix64(
        (uint64_view[chunk_starts] << (8 - np.minimum(remaining, 8)) * 8)
        + remaining * np.uint64(_GOLDEN)
    )
    hashes = np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(n_chunks) - 1], prepend=np.uint64(0)
    )
    return HashedWords(
        hashes, np.searchsorted(starts, text_starts), starts, ends, data, text_starts
    )


def hash_ngrams(values: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``n`` consecutive values in about ``2 log n`` passes."""
    if len(values) < n:
        return np.empty(0, np.uint64)
    values = values.astype(np.uint64, copy=False)
    hashes, length = values, 1
    for bit in bin(n)[3:]:
        hashes = (
            hashes[:-length] * np.uint64(pow(_GOLDEN, length, 1 << 64))
            + hashes[length:]
        )
        length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN) + values[length:]
            length += 1
    return mix64(hashes)


def hash_ngrams_within_texts(
    values: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start positions of the n-grams that do not cross a text boundary."""
    hashes = hash_ngrams(values, n)
    starts = np.flatnonzero(text_indices[: len(hashes)] == text_indices[n - 1 :])
    return hashes[starts], starts


def offsets_to_text_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
