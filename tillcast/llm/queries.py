"""Predefined corpus reports over a directory of Parquet tables, as functions of ``(spark, data_dir)``.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Each report applies one operator to a whole table.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import classifiers, pii, warc
from tillcast.llm.decontamination import flag_contaminated
from tillcast.llm.exact_dedup import exact_duplicates
from tillcast.llm.html_text import extract_main_text
from tillcast.llm.jaccard_join import near_duplicates
from tillcast.llm.mixing import plan_mix
from tillcast.llm.quality import train_quality
from tillcast.llm.suffix_dedup import remove_duplicate_substrings
from tillcast.llm.toxicity import train_toxicity
from tillcast.sources.filesystem import new_scratch_path
from tillcast.sources.tables import read_table, table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named table in ``data_dir``."""
    return read_table(spark, table_location(data_dir, name))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the number of matched items and the largest item overlap."""
    return flag_contaminated(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the first id and size of its exact duplicate group after normalizing whitespace."""
    return exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 150% of the corpus, with source weights 5, 2, 1, 5, ..."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings, and a digest of the remainder."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's unobfuscated PII spans, plus all spans, obfuscated or not."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = pii.find_pii(read_corpus_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "plain", F.filter("spans", lambda span: ~span.disguised)
    ).select(
        "doc_id",
        *map(count_spans, pii.PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new WARC archive, read it back and return each record's metadata."""
    location = new_scratch_path(spark, "web-archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), location)
    records = warc.read_records(spark, location)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a third of the labels held out of training."""
    return _score_with_holdout(
        spark, data_dir, train_quality, classifiers.in_fold(3, 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a fifth of the labels held out of training."""
    return _score_with_holdout(
        spark, data_dir, train_toxicity, classifiers.in_fold(5, 0)
    )


def _score_with_holdout(
    spark: SparkSession,
    data_dir: str,
    train: Callable[[DataFrame, DataFrame], classifiers.TextModel],
    held_out: Column,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train(docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out))
    return classifiers.classify(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page and add its length in characters."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
