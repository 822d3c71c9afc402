"""Deep-shallow sorting of one bucket of suffixes; see Manzini and Ferragina (2004).

Multikey quicksort orders the suffixes that differ early. Groups that are still tied at the shallow depth share
long prefixes, and are sorted with a blind trie using one full comparison per suffix.
"""

from collections.abc import Sequence

_KEY_BYTES = 16


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    length = min(len(a), len(b))
    return (
        length
        - ((int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length() + 7)
        // 8
    )


def sort_suffixes(suffixes: Sequence[bytes], shallow_depth: int) -> list[int]:
    """Return the indices that sort ``suffixes`` lexicographically. The sort is stable."""
    order: list[int] = []
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_sort(suffixes, group)
        else:
            keys = [suffixes[index][depth : depth + _KEY_BYTES] for index in group]
            pivot = sorted((keys[0], keys[len(keys) // 2], keys[-1]))[1]
            less, equal, greater = [], [], []
            for index, key in zip(group, keys):
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += (greater, depth), (equal, depth + _KEY_BYTES), (less, depth)
    return order


def _blind_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort a group using a blind trie, which stores only the depths and bytes at which suffixes branch.

    An internal node is a ``(depth, children)`` tuple with children keyed by byte; the empty key marks a suffix
    that ends at that depth. A leaf is a list of the indices of equal suffixes.
    """
    trie = {b"": group[:1]}
    for index in group[1:]:
        _trie_insert(trie, suffixes, index)
    order: list[int] = []
    stack = [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            order += node
        else:
            stack += (node[1][byte] for byte in sorted(node[1], reverse=True))
    return order


def _trie_insert(trie: dict, suffixes: Sequence[bytes], index: int) -> None:
    """Insert a suffix: find the nearest one by blind search, compare them once, and branch at the first mismatch."""
    suffix = suffixes[index]
    leaf = trie[b""]
    while isinstance(leaf, tuple):
        depth, children = leaf
        leaf = children.get(suffix[depth : depth + 1]) or next(iter(children.values()))
    nearest = suffixes[leaf[0]]
    if nearest == suffix:
        leaf.append(index)
        return
    prefix_len = common_prefix_length(suffix, nearest)
    parent, byte = trie, b""
    while isinstance(parent[byte], tuple) and parent[byte][0] < prefix_len:
        depth, parent = parent[byte]
        byte = suffix[depth : depth + 1]
    if isinstance(parent[byte], list) or parent[byte][0] > prefix_len:
        parent[byte] = (
            prefix_len,
            {nearest[prefix_len : prefix_len + 1]: parent[byte]},
        )
    parent[byte][1][suffix[prefix_len : prefix_len + 1]] = [index]
