"""Build word shingle sets, prune them with a prefix filter, and order their tokens by document frequency."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import map_rows
from tillcast.llm.scratch import Store, workspace
from tillcast.session import ensure_parallelism

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match when their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``.

    Each task holds two blocks of about ``block_sets`` sets or ``block_tokens`` tokens. Neither affects the result.
    """

    words: int = 5
    percent: int = 75
    block_sets: int = 256
    block_tokens: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.words, self.block_sets, self.block_tokens) < 1
        ):
            raise InvalidInputError(
                "The similarity must lie in 1..100 percent, and all sizes must be positive"
            )

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap a set of ``size`` needs to match, which is also the minimum size of its match."""
        return -(-size * self.percent // 100)


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return np.empty(0, np.int64)
    width = min(shingle_size, len(word_hashes))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes = np.sort(hashes.view(np.int64))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _compute_sketches(
    similarity: SimilarityConfig, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each document's set size, digest, prefix of lowest hashes, and how many of those may be unique to it.

    If two sets share at least ``min_overlap`` tokens, the k-th shared token is among the first
    ``size - min_overlap + k`` of either set, under any common ordering. A set with a match therefore shares at least
    ``prefix_margin`` of its prefix hashes, evaluated at the size of its smallest possible match.
    """

    def prefix_margin(size: int) -> int:
        return 1 + similarity.least_overlap(size) // 8

    for doc_id, text in texts:
        hashes = shingle_hashes(text, similarity.words)
        min_overlap = similarity.least_overlap(len(hashes))
        prefix = hashes[: len(hashes) - min_overlap + prefix_margin(len(hashes))]
        yield doc_id, len(hashes), xxhash.xxh3_128_digest(
            hashes.tobytes()
        ), prefix, len(prefix) - prefix_margin(min_overlap)


def screen_candidates(
    texts: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return ``doc_id, n_shingles, digest`` and ``may_link``, which is false only when a match is impossible."""
    schema = (
        "doc_id long, n_shingles long, digest binary, lowest array<long>, allowed long"
    )
    with workspace(texts.sparkSession, "shingle-screen") as store_temp:
        sketches = store_temp(
            map_rows(
                ensure_parallelism(texts),
                partial(_compute_sketches, similarity),
                schema,
            )
        )
        singleton_counts = (
            sketches.select("doc_id", F.explode("lowest").alias("token"))
            .groupBy("token")
            .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
            .filter("holders = 1")
            .groupBy("doc_id")
            .agg(F.count("*").alias("n_own"))
        )
        may_link = F.coalesce("n_own", F.lit(0)) <= F.col("allowed")
        screened = sketches.join(singleton_counts, "doc_id", "left")
        return store(
            screened.select(
                "doc_id", "n_shingles", "digest", may_link.alias("may_link")
            )
        )


def build_ordered_sets(
    candidates: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each set's shared ``tokens`` sorted by ascending ``frequencies``, and the ``buckets`` of its prefix.

    Tokens unique to one set would sort first and never match, so they are dropped and only counted in ``size``.
    """

    def build_shingle_sets(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, n_copies in rows:
            hashes = shingle_hashes(text, similarity.words)
            yield doc_id, n_copies, len(hashes), similarity.least_overlap(
                len(hashes)
            ), hashes

    schema = (
        "doc_id long, copies long, size long, least_overlap int, tokens array<long>"
    )
    with workspace(candidates.sparkSession, "shingle-order") as store_temp:
        sets = store_temp(map_rows(candidates, build_shingle_sets, schema))
        tokens = ensure_parallelism(sets.select("doc_id", "tokens")).select(
            "doc_id", F.explode("tokens").alias("token")
        )
        token_counts = tokens.groupBy("token").agg(
            F.count("*").alias("frequency"), F.min("doc_id").alias("bucket")
        )
        shared_tokens = (
            tokens.join(store_temp(token_counts.filter("frequency > 1")), "token")
            .groupBy("doc_id")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("frequency", "token", "bucket"))
                ).alias("shared")
            )
        )
        prefix_length = F.size("shared") - F.col("least_overlap") + 1
        ordered_sets = shared_tokens.join(sets.drop("tokens"), "doc_id").filter(
            prefix_length > 0
        )
        return store(
            ordered_sets.select(
                "doc_id",
                "copies",
                "size",
                F.col("shared.token").alias("tokens"),
                F.col("shared.frequency").alias("frequencies"),
                F.slice("shared.bucket", 1, prefix_length).alias("buckets"),
            )
        )
