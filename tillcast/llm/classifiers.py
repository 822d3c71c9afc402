"""Shared text classifier utilities: held-out folds, bounded sampling of labelled texts, and scoring."""

from collections.abc import Iterable
from itertools import batched
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.corpus import sanitize_utf8, values
from tillcast.session import ensure_parallelism, task_count

THRESHOLD = 0.5
MAX_EXAMPLES = 30_000
_TEXT_BATCH_SIZE = 512


class TextModel(Protocol):
    """A fitted model. It is serialized with each task, so its size must not depend on the corpus."""

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        """Predict the probability of label 1 for each text in a non-empty batch."""


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of at most ``max_examples`` documents, with a hash of the text as ``key``.

    Ids are sampled by hash before any text is read, and the size limit makes the sample safe to broadcast.
    Labels other than 0 and 1 are ignored. Duplicate texts become one example with the majority label.
    """
    doc_labels = (
        labels.filter(F.col(label_column).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_column).alias("label"))
    )
    sampled = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .withColumn("text", sanitize_utf8("text"))
    )
    unique_docs = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = unique_docs.groupBy("text").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )
    keyed = examples.select(F.xxhash64("text").alias("key"), "text", "label")
    return keyed.repartition(task_count(docs.sparkSession), "key")


def collect_training_arrays(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect ``key, features, label`` for a sample from :func:`sample_labelled_texts`, in deterministic order."""
    table = examples.toArrow().sort_by("key")
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    return table["key"].to_numpy(), features, table["label"].to_numpy()


def score(model: TextModel, text: Column | str = "text") -> Column:
    """Return the model's probability for the full text. Null is scored as an empty string."""

    @F.arrow_udf("double")
    def probabilities(texts: pa.Array) -> pa.Array:
        batch_scores = [
            model.probabilities(batch)
            for batch in batched(values(texts), _TEXT_BATCH_SIZE)
        ]
        return pa.array(np.concatenate([np.empty(0), *batch_scores]))

    return probabilities(sanitize_utf8(text))


def classify(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``doc_id, score, predicted`` for every row, regardless of its id. Scores depend only on the text."""
    scores = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", score(model).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
