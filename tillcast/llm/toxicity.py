"""Score toxicity using gradient-boosted trees over dense features, with isotonic calibration.

The features are match rates for two lexicons, the proximity of matches to second-person words, and rates of capitals,
punctuation and obfuscation. One lexicon is built in. The other is learned from the labels, as words and stems that
occur mostly in toxic texts, so the model also handles languages and slang that no word list covers.

Training is cross-fitted: each example is featurized with an out-of-fold lexicon, and calibration is fitted on
out-of-fold scores. The inputs to both the trees and the calibration are therefore representative of unseen texts.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import classifiers
from tillcast.llm.boosting import (
    BoostingParams,
    Calibration,
    Forest,
    fit_forest,
    fit_isotonic,
)
from tillcast.llm.corpus import map_rows
from tillcast.llm.scratch import workspace
from tillcast.llm.wording import character_class_ratios, tokenize_words

# Common insults, profanity and hateful terms in English, Spanish, French and German.
ABUSIVE_WORDS = frozenset("""
    asshole bastard bitch crap cretin disgusting dumb fool fuck fucking hate idiot idiots imbecile jerk loser losers
    moron morons pathetic scum shit stupid ugly worthless
    cabrón estúpido gilipollas idiota imbécil mierda pendejo
    abruti connard crétin merde ordure salaud
    abschaum arschloch depp dummkopf scheiße trottel
    """.split())
# Words that address the reader, in the same languages.
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself you're u ur tú tu usted eres toi vous votre du dich dir dein".split()
)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_OBFUSCATION_PATTERN = re.compile(
    r"[^\W\d_][013457@$!*]+[^\W\d_]|[^\W\d_](?:[._-][^\W\d_]\b){2}|([^\W\d_])\1\1\1"
)

_STEM_LENGTHS = (4, 5, 6, 7)
_WEIGHT_TIERS = (0.5, 0.65, 0.8, 0.9, 0.96)
_TOP_K_WEIGHTS = 3
_PROXIMITY_WINDOW = 5
_NUM_FOLDS = 5
_MIN_TOXIC_TEXTS = 3
_TERM_COUNT_BATCH_SIZE = 1000
_WORD_CACHE_SIZE = 200_000
# Default score when there are no labels, so that nothing is flagged without evidence.
_PRIOR = 0.1


def _candidate_terms(word: str) -> list[str]:
    """Return the lexicon terms that can match a word: the full word with a trailing space, and its stems."""
    return [
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


class Lexicon(dict):
    """Maps a word to ``(learned weight, is abusive, is obfuscated)``, or to None if none of these apply.

    Entries are computed lazily from the learned term ``weights`` and stored in a size-limited cache.
    """

    def __init__(self, weights: Mapping[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[float, bool, bool] | None:
        variants = [word]
        is_obfuscated = _OBFUSCATION_PATTERN.search(word) is not None
        if is_obfuscated or not word.isalpha():
            normalized = word.translate(_LEETSPEAK_TABLE)
            variants += normalized, re.sub(r"(.)\1\1+", r"\1", normalized)
        weight = max(
            self.weights.get(term, 0.0)
            for variant in variants
            for term in _candidate_terms(variant)
        )
        entry = weight, not ABUSIVE_WORDS.isdisjoint(variants), is_obfuscated
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = entry if any(entry) else None
        return self[word]


def extract_text_features(text: str, lexicon: Lexicon) -> list[float]:
    """Return the feature vector for a text. All features are 0 for an empty text."""
    words = tokenize_words(text)
    n_words = max(len(words), 1)
    matches = [
        (idx, *entry)
        for idx, entry in enumerate(map(lexicon.__getitem__, words))
        if entry
    ]
    positions, weights, abusive, obfuscated = np.array(matches, float).reshape(-1, 4).T
    match_counts = np.array(
        [
            *(weights[:, None] >= _WEIGHT_TIERS).sum(axis=0),
            abusive.sum(),
            obfuscated.sum(),
        ]
    )
    sorted_weights = sorted(
        {words[idx]: weight for idx, weight, _, _ in matches}.values(), reverse=True
    )
    char_ratios = character_class_ratios(text)
    return [
        float(len(words)),
        *match_counts,
        *match_counts / n_words,
        *(sorted_weights + [0.0] * _TOP_K_WEIGHTS)[:_TOP_K_WEIGHTS],
        *_second_person_features(words, positions[(weights > 0) | (abusive > 0)]),
        sum(map(str.isupper, text.split())) / n_words,
        *(char_ratios[char_class] for char_class in ("upper", "exclamation", "symbol")),
    ]


def _second_person_features(
    words: Sequence[str], toxic_positions: np.ndarray
) -> tuple[float, float, float]:
    """Return the rate of second-person words, their inverse minimum distance to a toxic word, and the nearby toxic count."""
    pronoun_positions = np.flatnonzero(
        np.fromiter(map(SECOND_PERSON_WORDS.__contains__, words), bool, len(words))
    )
    padded = np.concatenate(([-np.inf], pronoun_positions, [np.inf]))
    next_idx = np.searchsorted(padded, toxic_positions)
    distances = np.minimum(
        padded[next_idx] - toxic_positions, toxic_positions - padded[next_idx - 1]
    )
    proximity = 1 / max(distances.min(initial=np.inf), 1)
    return (
        len(pronoun_positions) / max(len(words), 1),
        proximity,
        float((distances <= _PROXIMITY_WINDOW).sum()),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibration. Apply it with :func:`tillcast.llm.classifiers.classify`."""

    lexicon: Lexicon
    forest: Forest
    calibration: Calibration

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        features = np.array(
            [extract_text_features(text, self.lexicon) for text in texts]
        )
        return self.calibration.apply(self.forest.probabilities(features))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = classifiers.MAX_EXAMPLES,
    max_terms: int = 20_000,
    boosting: BoostingParams = BoostingParams(
        n_trees=60, depth=3, learning_rate=0.15, l2=2.0
    ),
) -> ToxicityModel:
    """Train a model of ``labels.toxic`` using at most ``max_examples`` documents and ``max_terms`` lexicon terms.

    Term counting and feature extraction run on the executors; only the lexicon and features are collected. Null labels
    are ignored. With a single class the model always predicts that class, and with no labels it predicts non-toxic.
    """
    with workspace(docs.sparkSession, "toxicity-sample") as store:
        sample_df = store(
            classifiers.sample_labelled_texts(docs, labels, "toxic", max_examples)
        )
        full_lexicon, oof_lexicons = _learn_lexicons(sample_df, max_terms)

        def featurize_partition(examples: Iterator[tuple]) -> Iterator[tuple]:
            return (
                (
                    key,
                    extract_text_features(text, oof_lexicons[key % _NUM_FOLDS]),
                    label,
                )
                for key, text, label in examples
            )

        features_df = map_rows(
            sample_df,
            featurize_partition,
            "key long, features array<double>, label int",
        )
        keys, features, targets = classifiers.collect_training_arrays(
            features_df, len(extract_text_features("", full_lexicon))
        )
    oof_scores = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        holdout = keys % _NUM_FOLDS == fold
        oof_scores[holdout] = fit_forest(
            features[~holdout], targets[~holdout], _PRIOR, boosting
        ).probabilities(features[holdout])
    return ToxicityModel(
        full_lexicon,
        fit_forest(features, targets, _PRIOR, boosting),
        fit_isotonic(oof_scores, targets),
    )


def _count_terms(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Yield partial counts of uses, toxic uses and toxic texts per term and fold. A word counts once per text."""
    for batch in batched(examples, _TERM_COUNT_BATCH_SIZE):
        for fold in range(_NUM_FOLDS):
            doc_freqs, uses, toxic_uses, toxic_texts = (
                Counter(),
                Counter(),
                Counter(),
                Counter(),
            )
            for _, text, is_toxic in (
                example for example in batch if example[0] % _NUM_FOLDS == fold
            ):
                distinct_words = set(tokenize_words(text))
                doc_freqs.update(distinct_words)
                if is_toxic:
                    terms = [
                        term
                        for word in distinct_words
                        for term in _candidate_terms(word)
                    ]
                    toxic_uses.update(terms)
                    toxic_texts.update(set(terms))
            for word, n_texts in doc_freqs.items():
                for term in _candidate_terms(word):
                    uses[term] += n_texts
            yield from (
                (term, fold, n_uses, toxic_uses[term], toxic_texts[term])
                for term, n_uses in uses.items()
            )


def _learn_lexicons(
    sample_df: DataFrame, max_terms: int
) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full-sample lexicon and an out-of-fold lexicon for each fold.

    A term's weight is the toxic fraction of its uses, smoothed with two non-toxic pseudocounts to downweight rare terms.
    """
    count_cols = ("uses", "toxic_uses", "toxic_texts")
    counts_df = map_rows(
        sample_df,
        _count_terms,
        "term string, fold int, uses long, toxic_uses long, toxic_texts long",
    )
    fold_aggs = (
        F.sum(F.expr(f"if(fold = {fold}, {name}, 0)"))
        for name in count_cols
        for fold in range(_NUM_FOLDS)
    )
    weight = F.col("toxic_uses") / (F.col("uses") + 2)
    top_terms = (
        counts_df.groupBy("term")
        .agg(
            F.array(*fold_aggs).alias("by_fold"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .filter(
            (F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
            & (weight >= _WEIGHT_TIERS[0] / 2)
        )
        .orderBy(weight.desc(), "term")
        .limit(max_terms)
        .collect()
    )
    fold_counts = np.array([row.by_fold for row in top_terms]).reshape(
        -1, len(count_cols), _NUM_FOLDS
    )

    def build_lexicon(folds: np.ndarray) -> Lexicon:
        uses, toxic_uses, toxic_texts = fold_counts[:, :, folds].sum(axis=2).T
        weights = toxic_uses / (uses + 2)
        selected_indices = np.flatnonzero(
            (toxic_texts >= _MIN_TOXIC_TEXTS) & (weights >= _WEIGHT_TIERS[0])
        )
        return Lexicon(
            {top_terms[idx].term: float(weights[idx]) for idx in selected_indices}
        )

    return build_lexicon(np.arange(_NUM_FOLDS)), [
        build_lexicon(np.arange(_NUM_FOLDS) != fold) for fold in range(_NUM_FOLDS)
    ]
