"""Build a training mix from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes the previous stage's output and the directory containing the ``documents``, ``labels`` and
``benchmark`` tables. Extra columns pass through. Null text is treated as empty, and empty input gives empty output.
The quality stage scores every row; later stages deduplicate on ``doc_id`` and drop rows where it is null.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.exact_dedup import drop_exact_duplicates
from tillcast.llm.jaccard_join import drop_near_duplicates
from tillcast.llm.mixing import mix_sources
from tillcast.llm.quality import filter_by_quality, train_quality
from tillcast.llm.queries import read_corpus_table
from tillcast.llm.scratch import stored, workspace
from tillcast.session import build_session, ensure_parallelism
from tillcast.sources.tables import write_table

# Default Arrow batches hold tens of megabytes of text, and the JVM and each Python worker keep several copies.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def _set_small_arrow_batches(spark: SparkSession) -> None:
    """Reduce the Arrow batch size. The config is left set because Spark only reads it when an action runs."""
    for key, value in _ARROW_BATCH_CONF.items():
        spark.conf.set(key, value)


@contextmanager
def _preserve_arrow_batch_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _ARROW_BATCH_CONF}
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    _set_small_arrow_batches(spark)
    model = train_quality(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    return filter_by_quality(ensure_parallelism(docs), model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest ``doc_id`` in each group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component of near-duplicates (5-word shingle Jaccard >= 0.75)."""
    _set_small_arrow_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    _set_small_arrow_batches(spark)
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight; copies are numbered in ``copy_no``."""
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with _preserve_arrow_batch_conf(spark), workspace(
        spark, "corpus-stages"
    ) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir), "training-mix")


def main() -> None:
    """Run the pipeline on a data directory and write the training mix to the output location."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a text corpus."
    )
    parser.add_argument(
        "data_dir",
        help="a folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument("output")
    args = parser.parse_args()
    mixed_df = write_table(
        run(build_session("corpus pipeline"), args.data_dir), args.output
    )
    print(f"{mixed_df.count()} documents in the mix")


if __name__ == "__main__":
    main()
