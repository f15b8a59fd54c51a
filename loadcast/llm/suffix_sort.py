"""Deep-shallow sorting, after Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction" (2004)."""

from collections.abc import Sequence

SHALLOW_DEPTH = 32

# Multikey quicksort treats this many bytes as a single character.
_KEY_BYTES = 16


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix."""
    if left == right:
        return len(left)
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def deep_shallow_sort(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort the suffixes lexicographically.

    Multikey quicksort orders them by their first ``shallow_depth`` bytes. Groups that are still tied have long common
    prefixes that quicksort would rescan repeatedly, so they are sorted with a blind trie, which needs only one string
    comparison per suffix.
    """
    order, stack = [], [(range(len(suffixes)), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_trie_sort(suffixes, group)
        else:
            keys = [suffixes[idx][depth : depth + _KEY_BYTES] for idx in group]
            pivot = keys[len(keys) // 2]
            less = []
            equal = []
            greater = []
            for idx, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    idx
                )
            stack += [(greater, depth), (equal, depth + _KEY_BYTES), (less, depth)]
    return order


def _blind_trie_sort(suffixes: Sequence[bytes], group: Sequence[int]) -> list[int]:
    """Sort a group of suffix indices with a blind trie, which stores only branching positions.

    An internal node is ``(depth, children)``, with children keyed by the byte at that depth, or by the empty string
    for a suffix that ends there. A leaf is a list of the indices of equal suffixes.
    """
    root = {b"": [group[0]]}
    for idx in group[1:]:
        suffix, node = suffixes[idx], root[b""]
        while type(node) is tuple:
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = suffixes[node[0]]
        if suffix == nearest:
            node.append(idx)
            continue
        lcp = common_prefix_length(suffix, nearest)
        parent, branch = root, b""
        while type(parent[branch]) is tuple and parent[branch][0] < lcp:
            depth, parent = parent[branch]
            branch = suffix[depth : depth + 1]
        if type(parent[branch]) is list or parent[branch][0] > lcp:
            parent[branch] = (lcp, {nearest[lcp : lcp + 1]: parent[branch]})
        parent[branch][1][suffix[lcp : lcp + 1]] = [idx]

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if type(node) is list:
            order += node
        else:
            stack += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return order
