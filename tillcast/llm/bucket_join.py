"""Bucketed similarity join that links ordered sets without materializing the matching pairs.

Every token belongs to a bucket, keyed by the first document that contains it. A set is assigned to the buckets of
its prefix tokens, which mostly coincide for near-duplicates. Large buckets are split into blocks, and each pair of
blocks, a *tile*, is joined by :mod:`tillcast.llm.prefix_tree`. Each tile emits a spanning forest and link counts.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm import prefix_tree
from tillcast.llm.components import connected_components
from tillcast.llm.corpus import map_rows
from tillcast.llm.scratch import Store
from tillcast.llm.shingles import SimilarityConfig
from tillcast.operators.shards import repartition_by_modulo
from tillcast.session import task_count

_RING_OFFSETS = (-1, 0, 1)


def find_components_with_link_counts(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node, component_id, n_links`` for each set with at least one link.

    Counting requires every tile, so total work is quadratic in bucket size, although the work per task is not.
    """
    entries = _entries(sets)
    links = _join_blocks(
        entries,
        _count_blocks(entries, similarity, store),
        _unsettled_partner_blocks(),
        similarity,
        store,
    )
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return connected_components(links.select("node", "root"), store).join(
        counts, "node"
    )


def find_components(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``node, component_id`` for each linked set, skipping comparisons of sets known to be connected.

    The first pass joins only adjacent blocks in a ring, which takes linear time and connects large near-duplicate
    clusters. Sets in a skewed bucket's largest component are then *settled*; only the rest are joined with all sets.
    """
    entries = _entries(sets)
    blocks = _count_blocks(entries, similarity, store)
    neighbours = F.array_distinct(
        F.array(
            *(
                F.pmod(F.col("block") + step, F.col("n_blocks"))
                for step in _RING_OFFSETS
            )
        )
    )
    labels = connected_components(
        _join_blocks(entries, blocks, neighbours, similarity, store).select(
            "node", "root"
        ),
        store,
    )
    skewed_buckets = blocks.filter(F.col("n_blocks") > len(_RING_OFFSETS))
    if not skewed_buckets.count():
        return labels

    skewed_entries = entries.join(skewed_buckets, "bucket", "left_semi").join(
        labels, F.col("doc_id") == F.col("node"), "left"
    )
    skewed_entries = store(
        skewed_entries.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    )
    sizes = skewed_entries.groupBy("bucket", "component_id").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest")
    )
    entries = skewed_entries.join(store(largest), "bucket").withColumn(
        "is_settled", F.col("component_id") == F.col("largest")
    )
    links = _join_blocks(
        entries,
        _count_blocks(entries, similarity, store),
        _unsettled_partner_blocks(),
        similarity,
        store,
    )
    return connected_components(links.select("node", "root").union(labels), store)


def _entries(sets: DataFrame) -> DataFrame:
    return sets.withColumn("bucket", F.explode(F.array_distinct("buckets"))).withColumn(
        "is_settled", F.lit(False)
    )


def _count_blocks(
    entries: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Compute ``n_blocks`` for each bucket with pairs to compare. The first ``n_open`` blocks hold unsettled sets."""

    def count_required_blocks(condition: Column) -> Column:
        n_tokens = F.sum(F.when(condition, F.col("size")).otherwise(0))
        return F.ceil(
            F.greatest(
                F.count_if(condition) / similarity.block_sets,
                n_tokens / similarity.block_tokens,
            )
        )

    n_open = count_required_blocks(~F.col("is_settled"))
    counts = entries.groupBy("bucket").agg(
        F.count("*").alias("n_sets"),
        n_open.alias("n_open"),
        (n_open + count_required_blocks(F.col("is_settled"))).alias("n_blocks"),
    )
    return store(counts.filter("n_sets > 1 AND n_open > 0"))


def _unsettled_partner_blocks() -> Column:
    """Return the blocks a set must be joined with, skipping only pairs in which both sets are settled."""
    return F.sequence(
        F.lit(0),
        F.when(F.col("is_settled"), F.col("n_open")).otherwise(F.col("n_blocks")) - 1,
    )


class _TileEntry(NamedTuple):
    """A set assigned to a tile."""

    bucket: int
    tile: int
    block: int
    other_block: int
    doc_id: int
    copies: int
    size: int
    tokens: np.ndarray
    frequencies: np.ndarray
    buckets: np.ndarray


def _join_blocks(
    entries: DataFrame,
    blocks: DataFrame,
    partners: Column,
    similarity: SimilarityConfig,
    store: Store,
) -> DataFrame:
    """Join each block with its ``partners``, co-locating each tile's rows and spreading a bucket's tiles over tasks."""
    doc_hash = F.xxhash64("doc_id")
    n_open = F.col("n_open")
    block = F.when(
        F.col("is_settled"), n_open + F.pmod(doc_hash, F.col("n_blocks") - n_open)
    )
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    tile_entries = (
        entries.join(blocks, "bucket")
        .withColumn("block", block.otherwise(F.pmod(doc_hash, n_open)))
        .withColumn("other_block", F.explode(partners))
        .withColumn("tile", F.shiftright(high * (high + 1), 1) + low)
        .select(*_TileEntry._fields)
    )
    partitioned = repartition_by_modulo(
        tile_entries, task_count(entries.sparkSession), F.hash("bucket") + F.col("tile")
    )
    tiles = partitioned.sortWithinPartitions("bucket", "tile")
    return store(
        map_rows(
            tiles,
            partial(_join_tiles, similarity.percent),
            "node long, root long, n_links long",
        )
    )


def _join_tiles(percent: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Per tile, yield each linked set's id, the smallest id in its component, and its number of linked documents."""
    for _, tile in groupby(
        map(_TileEntry._make, rows), key=lambda row: (row.bucket, row.tile)
    ):
        tile_entries = list(tile)
        copies = {row.doc_id: row.copies for row in tile_entries}
        components = {doc_id: [doc_id] for doc_id in copies}
        n_links: Counter[int] = Counter()
        for a, b in _find_linked_pairs(tile_entries, percent):
            n_links[a] += copies[b]
            n_links[b] += copies[a]
            if components[a] is not components[b]:
                merged = sorted(components[a] + components[b])
                components.update(dict.fromkeys(merged, merged))
        yield from (
            (doc_id, components[doc_id][0], count) for doc_id, count in n_links.items()
        )


def _find_linked_pairs(
    tile_entries: list[_TileEntry], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield a tile's similar pairs whose first common token belongs to its bucket, so no pair is emitted twice."""
    _, first_indices, inverse = np.unique(
        np.concatenate([row.tokens for row in tile_entries]), True, True
    )
    frequencies = np.concatenate([row.frequencies for row in tile_entries])[
        first_indices
    ]
    token_ranks = np.argsort(np.argsort(frequencies, kind="stable"))[inverse]
    ranks_per_set = np.split(
        token_ranks,
        np.cumsum([len(row.tokens) for row in tile_entries[:-1]], dtype=int),
    )
    build_sets, probe_sets, bucket_tokens = [], [], []
    for row, tokens in zip(tile_entries, ranks_per_set):
        ordered_set = prefix_tree.OrderedSet(row.doc_id, row.size, tokens)
        bucket_tokens.append(tokens[: len(row.buckets)][row.buckets == row.bucket])
        if row.block <= row.other_block:
            build_sets.append(ordered_set)
        if row.block >= row.other_block:
            probe_sets.append(ordered_set)
    if build_sets and probe_sets:
        is_self_join = tile_entries[0].block == tile_entries[0].other_block
        bucket_mask = prefix_tree.bit_mask(np.concatenate(bucket_tokens))
        yield from prefix_tree.find_similar_pairs(
            prefix_tree.build(build_sets),
            probe_sets,
            percent,
            bucket_mask,
            is_self_join,
        )
