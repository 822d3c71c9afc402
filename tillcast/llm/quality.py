"""Classify text quality with gradient-boosted trees over document-level statistics."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillcast.llm import classifiers
from tillcast.llm.boosting import BoostingParams, Forest, fit_forest
from tillcast.llm.corpus import map_rows
from tillcast.llm.wording import character_class_ratios, tokenize_words, stop_word_ratio

# Default score when there are no labels, so that no text is rejected without evidence.
_PRIOR = 0.9
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "。")


class TextStatistics(NamedTuple):
    """Features for the quality model. All but the first four are ratios; all are 0 for empty text."""

    n_words: float
    mean_word_length: float
    longest_word: float
    words_per_line: float
    stop_words: float
    wordless_tokens: float
    distinct_words: float
    commonest_word: float
    stuttered_words: float
    repeated_trigrams: float
    repeated_line_characters: float
    finished_lines: float
    lower: float
    upper: float
    digit: float
    space: float
    sentence_mark: float
    exclamation: float
    symbol: float


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute the quality features of one text."""
    words = tokenize_words(text)
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    line_counts = Counter(filter(None, map(str.strip, text.splitlines())))
    n_lines = max(line_counts.total(), 1)
    n_trigrams = max(len(words) - 2, 0)
    return TextStatistics(
        n_words=len(words),
        mean_word_length=sum(map(len, words)) / n_words,
        longest_word=max(map(len, word_counts), default=0),
        words_per_line=len(words) / n_lines,
        stop_words=stop_word_ratio(words),
        wordless_tokens=word_counts[""] / n_words,
        distinct_words=len(word_counts) / n_words,
        commonest_word=max(word_counts.values(), default=0) / n_words,
        stuttered_words=sum(map(eq, words, words[1:])) / n_words,
        repeated_trigrams=(n_trigrams - len(set(zip(words, words[1:], words[2:]))))
        / max(n_trigrams, 1),
        repeated_line_characters=sum(
            len(line) * (count - 1) for line, count in line_counts.items()
        )
        / max(len(text), 1),
        finished_lines=sum(
            count
            for line, count in line_counts.items()
            if line.endswith(_SENTENCE_ENDS)
        )
        / n_lines,
        **character_class_ratios(text),
    )


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble over :class:`TextStatistics`; apply it with :func:`tillcast.llm.classifiers.classify`."""

    forest: Forest

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        return self.forest.probabilities(
            np.array([compute_text_statistics(text) for text in texts], float)
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = classifiers.MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from at most ``max_examples`` labelled documents.

    Features are computed on the executors, so the texts are never collected to the driver. Null labels are ignored.
    With only one class, every text gets that class; with no labels, every text is scored as high quality.
    """

    def extract_features(examples: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (key, list(map(float, compute_text_statistics(text))), label)
            for key, text, label in examples
        )

    sample = classifiers.sample_labelled_texts(docs, labels, "quality", max_examples)
    training_data = map_rows(
        sample, extract_features, "key long, features array<double>, label int"
    )
    _, features, targets = classifiers.collect_training_arrays(
        training_data, len(TextStatistics._fields)
    )
    return QualityModel(fit_forest(features, targets, _PRIOR, boosting))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = classifiers.THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores at least ``threshold``. Preserves all columns and requires no shuffle."""
    return docs.filter(classifiers.score(model) >= threshold)
