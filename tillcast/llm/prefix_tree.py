"""Prefix tree used by each Jaccard join task to compare two blocks of ordered sets.

Tokens are numbered by their position in the global order. Sets and edges are bit masks over those numbers, so
computing the overlap with a whole edge takes one bitwise AND and one bit count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class OrderedSet:
    """A document's shared tokens in ascending order. ``size`` also counts tokens unique to this set."""

    doc_id: int
    size: int
    tokens: np.ndarray


@dataclass
class Node:
    """A tree node with its incoming edge, the sets that end here and pruning bounds for its subtree."""

    edge: int
    next_token: int
    most_remaining: int
    least_size: int
    last_id: int
    ending: list[OrderedSet]
    children: list["Node"] = field(default_factory=list)


def bit_mask(tokens: np.ndarray) -> int:
    """Return an integer with a bit set at each position in ``tokens``."""
    flags = np.zeros(tokens.max(initial=0) + 1, bool)
    flags[tokens] = True
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def build(sets: Sequence[OrderedSet]) -> Node:
    """Build a path-compressed prefix tree (radix tree) from one or more sets and return its root."""
    roots: list[Node] = []
    stack = [
        (
            roots,
            sorted(
                sets, key=lambda token_set: token_set.tokens.astype(">u4").tobytes()
            ),
            0,
        )
    ]
    while stack:
        siblings, subtree_sets, start = stack.pop()
        first = subtree_sets[0].tokens
        last = subtree_sets[-1].tokens
        min_length = min(len(first), len(last))
        mismatches = np.flatnonzero(first[start:min_length] != last[start:min_length])
        depth = start + int(mismatches[0]) if len(mismatches) else min_length
        node = Node(
            edge=bit_mask(first[start:depth]),
            next_token=int(first[depth - 1]) + 1 if depth else 0,
            most_remaining=max(len(token_set.tokens) for token_set in subtree_sets)
            - depth,
            least_size=min(token_set.size for token_set in subtree_sets),
            last_id=max(token_set.doc_id for token_set in subtree_sets),
            ending=[
                token_set
                for token_set in subtree_sets
                if len(token_set.tokens) == depth
            ],
        )
        siblings.append(node)
        for _, branch in groupby(
            subtree_sets[len(node.ending) :],
            key=lambda token_set: token_set.tokens[depth],
        ):
            stack.append((node.children, list(branch), depth))
    return roots[0]


def find_similar_pairs(
    root: Node,
    probes: Sequence[OrderedSet],
    percent: int,
    owned_mask: int,
    is_self_join: bool,
) -> Iterator[tuple[int, int]]:
    """Yield ``(probe id, indexed set id)`` for each pair with a Jaccard similarity of at least ``percent``.

    All probes traverse the tree together, so the overlap with a prefix is computed once for its whole subtree. A
    probe is pruned from a subtree when the remaining tokens cannot provide enough overlap, or when its first common
    token is not in ``owned_mask``, meaning another task handles the pair. With ``is_self_join``, a probe matches
    only larger ids, which avoids self-matches and duplicate pairs.
    """
    stack = [
        (
            root,
            [(probe.doc_id, probe.size, bit_mask(probe.tokens), 0) for probe in probes],
        )
    ]
    while stack:
        node, candidates = stack.pop()
        active_probes = []
        for doc_id, size, mask, overlap in candidates:
            common = mask & node.edge
            if (
                is_self_join
                and doc_id >= node.last_id
                or common
                and not overlap
                and not common & -common & owned_mask
            ):
                continue
            overlap += common.bit_count()
            max_overlap = overlap + min(
                node.most_remaining, (mask >> node.next_token).bit_count()
            )
            if (100 + percent) * max_overlap >= percent * (size + node.least_size):
                active_probes.append((doc_id, size, mask, overlap))
        for indexed_set in node.ending:
            for doc_id, size, _, overlap in active_probes:
                if (100 + percent) * overlap >= percent * (size + indexed_set.size):
                    if not is_self_join or doc_id < indexed_set.doc_id:
                        yield doc_id, indexed_set.doc_id
        if active_probes:
            stack.extend((child, active_probes) for child in node.children)
