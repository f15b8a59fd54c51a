"""Conversions between Arrow list arrays and NumPy matrices, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, expr

_MASK_BITS = 64


def list_array_to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array. Nulls become NaN."""
    return (
        pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(len(arrays), -1)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def encode_sparse_array(name: str, length: int) -> tuple[Column, Column]:
    """Encode an array of non-null doubles as a ``present`` bitmask (one bit per element) and its ``nonzero`` values."""
    bits = [
        f"if(`{name}`[{i}] = 0, 0L, shiftleft(1L, {i % _MASK_BITS}))"
        for i in range(length)
    ]

    def build_or_expr(terms: list[str]) -> str:
        mid = len(terms) // 2
        return (
            f"({build_or_expr(terms[:mid])} | {build_or_expr(terms[mid:])})"
            if mid
            else terms[0]
        )

    masks = ", ".join(
        build_or_expr(bits[i : i + _MASK_BITS]) for i in range(0, length, _MASK_BITS)
    )
    return expr(f"array({masks})").alias("present"), array_remove(name, 0.0).alias(
        "nonzero"
    )


def decode_sparse_columns(
    present: pa.ChunkedArray, nonzero: pa.ChunkedArray
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Decode the output of :func:`encode_sparse_array`.

    Return the indices that are nonzero in at least one row, and an iterator over the dense column at each index.
    """
    masks = np.ascontiguousarray(list_array_to_matrix(present).T).view(np.uint64)
    values = pc.list_flatten(nonzero).to_numpy()
    combined_mask = np.bitwise_or.reduce(masks, axis=1)
    indices = np.flatnonzero(
        combined_mask[:, None] >> np.arange(_MASK_BITS, dtype=np.uint64) & 1
    )

    def iter_columns() -> Iterator[np.ndarray]:
        lengths = pc.list_value_length(nonzero).to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for index in indices.tolist():
            is_present = masks[index // _MASK_BITS] & (1 << index % _MASK_BITS) != 0
            yield np.where(is_present, values.take(offsets, mode="clip"), 0.0)
            offsets += is_present

    return indices, iter_columns()
