"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Input partitions form the leaves of a binomial tree. Each leaf holds a sorted run of its distinct digests, each
with its smallest id and its count. At every level, child runs are merged into their parent. The digest space is
hash-partitioned into slices with one tree each, so run size does not grow with the corpus and the roots are
distributed across the cluster. Even a text with a billion duplicates takes only one entry per run.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import deduplicate_by_id, null_to_empty, exclude_ids
from tillcast.llm.scratch import stored, workspace
from tillcast.session import task_count

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_FINGERPRINT_COLUMNS = ("digest", "n_bytes", "witness")
_RUN_ENTRIES = 4096
_COPIES_PER_COMPARISON = 64


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace into a single space, without trimming."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE, " ")


def exact_duplicates(docs: DataFrame, fan_in: int = 4, levels: int = 2) -> DataFrame:
    """Group documents with equal text after :func:`normalize_whitespace`, keeping each group's smallest ``doc_id``.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` for every document. Each of the ``levels`` merges
    ``fan_in`` runs into one, and neither setting changes the result. At every level, entries are merged only if their
    SHA-256, length and a second, independent hash match. Finally, each duplicate is verified against the kept text.

    Null and empty texts form one group. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return _find_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text")), fan_in, levels
    )


def drop_exact_duplicates(
    docs: DataFrame, fan_in: int = 4, levels: int = 2
) -> DataFrame:
    """Return the documents that :func:`exact_duplicates` keeps, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs,
        _find_duplicates(docs.select("doc_id", "text"), fan_in, levels).filter(
            ~F.col("kept")
        ),
    )


def _find_duplicates(texts: DataFrame, fan_in: int, levels: int) -> DataFrame:
    if fan_in < 2 or levels < 1:
        raise InvalidInputError(
            "A merge tree needs a fan-in of at least 2 and at least one level"
        )
    spark = texts.sparkSession
    with workspace(spark, "digest-runs") as store:
        digests = store(_compute_fingerprints(texts))
        n_slices = max(4 * task_count(spark), math.ceil(digests.count() / _RUN_ENTRIES))
        runs = _build_leaf_runs(digests, n_slices, fan_in**levels)
        for level in range(1, levels + 1):
            runs = _merge_into_parents(runs, fan_in**level)
        members = digests.join(
            runs.select(F.inline("run")), list(_FINGERPRINT_COLUMNS)
        ).select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
        members = stored(members, "exact-duplicates")
    verify_duplicates(members, texts)
    return members


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    return texts.select("doc_id", normalize_whitespace("text").alias("text")).select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("witness"),
    )


def _build_leaf_runs(digests: DataFrame, n_slices: int, n_leaves: int) -> DataFrame:
    """Build one sorted run per slice and leaf. Duplicates within a partition are aggregated before the shuffle."""
    entries = (
        digests.withColumn("node", F.spark_partition_id() % n_leaves)
        .groupBy("node", *_FINGERPRINT_COLUMNS)
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    run = F.sort_array(
        F.collect_list(F.struct(*_FINGERPRINT_COLUMNS, "keep_id", "group_size"))
    )
    return entries.groupBy(
        F.pmod(F.xxhash64("digest"), F.lit(n_slices)).alias("slice"), "node"
    ).agg(run.alias("run"))


def _merge_into_parents(runs: DataFrame, stride: int) -> DataFrame:
    """Merge runs by parent node, which is the node id rounded down to a multiple of ``stride``.

    Spark sorts arrays of structs with a natural merge sort, so sorting concatenated runs is a multiway merge.
    Equal fingerprints end up adjacent, with the smallest id first.
    """
    parent = F.col("node") - F.col("node") % stride
    merged = runs.groupBy("slice", parent.alias("node")).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("all")
    )
    entries, heads = F.col("all"), F.col("heads")

    def get_fingerprint(position: Column) -> Column:
        return F.struct(
            *(
                F.get(entries, position)[name].alias(name)
                for name in _FINGERPRINT_COLUMNS
            )
        )

    def merge_group(start: Column, next_start: Column) -> Column:
        group = F.slice(
            entries, start + 1, F.coalesce(next_start, F.size(entries)) - start
        )
        total = F.aggregate(
            group, F.lit(0).cast("long"), lambda acc, entry: acc + entry["group_size"]
        )
        return F.get(entries, start).withField("group_size", total)

    group_starts = F.filter(
        F.sequence(F.lit(0), F.size(entries) - 1),
        lambda i: (i == 0) | (get_fingerprint(i) != get_fingerprint(i - 1)),
    )
    # Spark may inline ``heads`` at every reference, so it must not be referenced in a per-entry expression.
    run = F.zip_with(heads, F.slice(heads, 2, F.size(heads)), merge_group)
    return merged.withColumn("heads", group_starts).select(
        "slice", "node", run.alias("run")
    )


def verify_duplicates(members: DataFrame, texts: DataFrame) -> None:
    """Raise unless every dropped document has the same normalized text as its group's kept document.

    Large groups are salted to avoid hot keys, with the kept text replicated to every salt value.
    """
    n_salts = F.ceil(F.col("group_size") / _COPIES_PER_COMPARISON)
    salt = F.pmod(F.xxhash64("doc_id"), n_salts)
    salts = F.when(F.col("kept"), F.sequence(F.lit(0), n_salts - 1)).otherwise(
        F.array(salt)
    )
    duplicates = (
        members.filter(F.col("group_size") > 1)
        .join(texts, "doc_id")
        .withColumn("text", normalize_whitespace("text"))
    )
    variants = duplicates.select(
        "keep_id", "text", F.explode(salts).alias("lot")
    ).distinct()
    mismatched_id = (
        variants.groupBy("keep_id", "lot")
        .count()
        .filter(F.col("count") > 1)
        .agg(F.min("keep_id"))
        .first()[0]
    )
    if mismatched_id is not None:
        raise InvalidInputError(
            f"A copy of document {mismatched_id} differs from it; did the input change during the job?"
        )
