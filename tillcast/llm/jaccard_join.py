"""Exact Jaccard similarity self-join on word shingles, using prefix trees.

1. Group documents with identical shingle sets into equivalence classes, so exact duplicates are never compared.
2. Prune classes that have too many unshared shingles to reach the similarity threshold.
3. Order the remaining shingles globally, rarest first. Similar sets then share a token in their prefixes.
4. Collapse equal-sized sets that differ only in unshared shingles, such as templated pages, to one representative.
5. Compare sets that share a prefix token using the prefix trees in :mod:`tillcast.llm.bucket_join`.

Shingles are compared by 64-bit hashes. Nothing is sampled or capped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import bucket_join
from tillcast.llm.corpus import (
    broadcast_if_small,
    deduplicate_by_id,
    null_to_empty,
    exclude_ids,
)
from tillcast.llm.scratch import Store, stored, workspace
from tillcast.llm.shingles import (
    SimilarityConfig,
    build_ordered_sets,
    screen_candidates,
)
from tillcast.session import ensure_parallelism


def near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single
    shingle. ``component_id`` is the smallest id in the connected component, and ``n_links`` counts directly linked
    documents, including exact duplicates. ``count_links=False`` omits that column and computes the same components
    at much lower cost when there are many near-duplicates.

    Null, empty and blank texts have no shingles or links. Rows are deduplicated by id, and rows with a null id
    are dropped.
    """
    return _run_similarity_join(
        deduplicate_by_id(docs.select("doc_id", "text")), config, count_links
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicates` component, with all its columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _run_similarity_join(docs, config, count_links=False).filter(
            "doc_id != component_id"
        ),
    )


def _run_similarity_join(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    with workspace(docs.sparkSession, "jaccard-join") as store:
        screened_docs = screen_candidates(texts, config, store)
        classes = store(
            screened_docs.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.max("may_link").alias("may_link"),
            )
        )
        candidates = broadcast_if_small(
            classes.filter("may_link").select("doc_id", "copies")
        )
        ordered_sets = build_ordered_sets(
            ensure_parallelism(texts).join(candidates, "doc_id"), config, store
        )
        class_components = (
            classes.join(
                _link_classes(ordered_sets, config, count_links, store),
                "doc_id",
                "left",
            )
            .filter("component_id IS NOT NULL OR copies > 1")
            .select(
                "digest",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
            )
        )
        result = screened_docs.join(class_components, "digest", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
        return stored(
            result if count_links else result.drop("n_links"), "near-duplicates"
        )


def _link_classes(
    ordered_sets: DataFrame, config: SimilarityConfig, count_links: bool, store: Store
) -> DataFrame:
    """Return ``doc_id, component_id`` and, if counted, ``n_links`` for each class linked to another class.

    Sets with the same size and shared tokens match the same other sets, and either all or none of them match each
    other, so only one representative per group is joined.
    """
    percent = config.percent
    signature_cols = ["size", "hash", "second_hash"]
    signatures = store(
        ordered_sets.select(
            "doc_id",
            "copies",
            "size",
            F.xxhash64("tokens").alias("hash"),
            F.xxhash64("size", "tokens").alias("second_hash"),
            (
                F.size("tokens").cast("long") * (100 + percent)
                >= F.col("size") * 2 * percent
            ).alias("twins_link"),
        )
    )
    groups = store(
        signatures.groupBy(*signature_cols).agg(
            F.min("doc_id").alias("node"), F.sum("copies").alias("weight")
        )
    )
    weights = broadcast_if_small(
        groups.selectExpr("node AS doc_id", "weight AS copies")
    )
    sets = store(ordered_sets.drop("copies").join(weights, "doc_id"))
    if count_links:
        components = bucket_join.find_components_with_link_counts(sets, config, store)
    else:
        components = bucket_join.find_components(sets, config, store).withColumn(
            "n_links", F.lit(None).cast("long")
        )
    n_intra_group_links = F.when(
        F.col("twins_link"), F.col("weight") - F.col("copies")
    ).otherwise(0)
    class_components = signatures.join(
        groups.join(components, "node", "left"), signature_cols
    )
    return class_components.filter(
        F.isnotnull("component_id") | (n_intra_group_links > 0)
    ).select(
        "doc_id",
        F.coalesce("component_id", "node").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + n_intra_group_links).alias("n_links"),
    )
