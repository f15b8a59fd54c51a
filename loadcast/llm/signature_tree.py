"""Signature trees for finding similar pairs among a bounded number of sets within a single task."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

MAX_LEAF_SIZE = 64


class SignatureNode(NamedTuple):
    """A tree node with its member sets, the bitwise OR of their token bitmaps, and their minimum and maximum size."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple


def build_token_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set from the concatenated tokens of all sets.

    Each token shared by two or more sets gets its own bit, so the AND of two bitmaps is their exact intersection.
    """
    order = np.argsort(tokens)
    duplicate_positions = np.flatnonzero(np.diff(tokens[order]) == 0)
    bits = np.cumsum(np.diff(duplicate_positions, prepend=-2) > 1, dtype=np.int32) - 1
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    bitmaps = np.zeros((len(sizes), (bits.max(initial=0) // 64 + 1) * 8), np.uint8)
    for positions in (duplicate_positions, duplicate_positions + 1):
        np.bitwise_or.at(
            bitmaps, (set_ids[positions], bits >> 3), (1 << (bits & 7)).astype(np.uint8)
        )
    return bitmaps.view(np.uint64)


def build_tree(
    members: np.ndarray, bitmaps: np.ndarray, sizes: np.ndarray
) -> SignatureNode:
    """Build a balanced tree over the sets in the given order. Pruning works best when similar sets are adjacent."""
    if len(members) <= MAX_LEAF_SIZE:
        member_sizes = sizes[members]
        return SignatureNode(
            members,
            np.bitwise_or.reduce(bitmaps[members]),
            int(member_sizes.min()),
            int(member_sizes.max()),
            (),
        )
    left, right = (
        build_tree(half, bitmaps, sizes) for half in np.array_split(members, 2)
    )
    min_size = min(left.smallest, right.smallest)
    max_size = max(left.largest, right.largest)
    return SignatureNode(
        members, left.bitmap | right.bitmap, min_size, max_size, (left, right)
    )


def find_similar_pairs(
    left: SignatureNode,
    right: SignatureNode,
    bitmaps: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join two trees, or self-join one, and yield the pairs whose Jaccard similarity is at least ``threshold``.

    The overlap of any two sets under a pair of nodes is bounded by the overlap of the nodes' bitmaps and by the smaller
    of their maximum set sizes. The node pair is pruned if that bound misses the threshold even for their smallest sets.
    """

    def meets_threshold(overlap, size_sum):
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        shared_bits = left.bitmap & right.bitmap
        max_overlap = min(
            int(np.bitwise_count(shared_bits).sum()), left.largest, right.largest
        )
        if not meets_threshold(max_overlap, left.smallest + right.smallest):
            continue
        if left is right and left.children:
            first, second = left.children
            stack += [(first, first), (first, second), (second, second)]
        elif left.children or right.children:
            stack += [
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            ]
        else:
            overlaps = _count_overlaps(
                bitmaps, left.members, right.members, np.flatnonzero(shared_bits)
            )
            is_similar = meets_threshold(
                overlaps, sizes[left.members, None] + sizes[right.members]
            )
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left is right else is_similar
            )
            yield left.members[rows], right.members[columns]


def _count_overlaps(
    bitmaps: np.ndarray, rows: np.ndarray, columns: np.ndarray, word_indices: np.ndarray
) -> np.ndarray:
    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, len(word_indices), 32):
        chunk = word_indices[start : start + 32]
        intersections = (
            bitmaps[rows[:, None, None], chunk] & bitmaps[columns[:, None], chunk]
        )
        overlaps += np.bitwise_count(intersections).sum(axis=2, dtype=np.int32)
    return overlaps
