"""Remove long duplicate substrings from a corpus with a distributed, sparse suffix array.

Every window of the minimum duplicate length has an anchor: the start of its minimizer, the short substring with
the lowest hash. Identical windows have their anchors at the same offset, so sorting only the suffixes that start
at anchors finds every duplicate that a full suffix sort would. Consecutive windows sharing an anchor form a piece.

Pieces are bucketed by the bytes at their anchor. Identical pieces are counted and deduplicated, and pieces in
singleton buckets are never extracted from their text. Each bucket is sorted with :mod:`tillcast.llm.deep_shallow`,
forwards and backwards from the anchor, and adjacent entries give the extent of each duplicate. Oversized buckets
are not truncated: their pieces are split into runs of fewer windows, which share longer anchors, and rebucketed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import map_rows, deduplicate_by_id, null_to_empty
from tillcast.llm.deep_shallow import common_prefix_length, sort_suffixes
from tillcast.llm.scratch import Store, stored, workspace
from tillcast.session import ensure_parallelism, task_count

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BATCH_SIZE = 1 << 16
_SHALLOW_DEPTH = 32

# An excerpt is a full text or a piece of it starting at ``origin``. Piece offsets are relative to their excerpt.
_EXCERPTS_SCHEMA = (
    "doc_id long, origin long, anchor int, bytes binary, bucket long, n_rivals long"
)
_PIECES_SCHEMA = "doc_id long, origin long, start int, end int, anchor int, bucket long, digest binary, reach int"
_RANGES_SCHEMA = "doc_id long, start long, end long"


@dataclass(frozen=True)
class SubstringDedupConfig:
    """``length`` is the minimum duplicate length in bytes. ``bucket_pieces`` limits the pieces a task sorts at once."""

    length: int = 400
    bucket_pieces: int = 1024

    def __post_init__(self) -> None:
        if min(self.length, self.bucket_pieces) < 1:
            raise InvalidInputError(
                "The repeat length and the bucket size must be positive"
            )

    @property
    def anchor_bytes(self) -> int:
        """The largest power of two up to ``length / 4``: long enough to be selective while keeping anchors sparse."""
        return 1 << max(self.length.bit_length() - 3, 0)


def remove_duplicate_substrings(
    docs: DataFrame, repeats: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of ``repeats.length`` bytes that occurs more than once.

    Texts are compared as UTF-8. Duplicates are detected in the original input, may overlap or occur within one
    document, and never span documents; all occurrences are removed. Returns ``doc_id, n_bytes``, the maximal
    removed ``spans`` (start and exclusive end), the ``kept`` bytes, and those bytes decoded as ``text``, with
    partially removed characters replaced by U+FFFD.

    Null text is treated as empty, and texts shorter than ``repeats.length`` are unchanged. Rows are deduplicated
    by id, and rows with a null id are dropped.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        null_to_empty("text").cast("binary").alias("bytes"),
    )
    with workspace(docs.sparkSession, "suffix-array") as store:
        ranges = reduce(DataFrame.union, _find_duplicate_ranges(texts, repeats, store))
        sorted_bounds = F.flatten(F.sort_array(F.collect_list(F.array("start", "end"))))
        ranges_by_doc = stored(
            ranges.groupBy("doc_id").agg(sorted_bounds.alias("bounds")),
            "repeated-ranges",
        )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    cleaned = map_rows(
        texts.join(ranges_by_doc, "doc_id", "left"), _remove_ranges, schema
    )
    return cleaned.withColumn("text", F.make_valid_utf8(F.col("kept").cast("string")))


def _find_duplicate_ranges(
    texts: DataFrame, repeats: SubstringDedupConfig, store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc_id, start, end`` whose union covers exactly the duplicated bytes."""
    excerpts = texts.select("doc_id", F.lit(0).cast("long").alias("origin"), "bytes")
    pieces = map_rows(
        ensure_parallelism(texts), partial(_split_by_anchor, repeats), _PIECES_SCHEMA
    )
    for next_window_count in (math.isqrt(repeats.length), 1, None):
        duplicate_ranges, candidates = _find_duplicates_and_candidates(
            store(pieces), store
        )
        yield duplicate_ranges
        extracted = store(
            map_rows(
                excerpts.join(candidates, ["doc_id", "origin"]),
                _extract_pieces,
                _EXCERPTS_SCHEMA,
            )
        )
        # The last pass needs no size limit: single-window pieces share a bucket only on a hash collision.
        is_oversized = (F.col("n_rivals") > repeats.bucket_pieces) & F.lit(
            next_window_count is not None
        )
        buckets = extracted.filter(~is_oversized).repartition(
            task_count(texts.sparkSession), "bucket"
        )
        yield map_rows(
            buckets.sortWithinPartitions("bucket"),
            partial(_sort_buckets, repeats),
            _RANGES_SCHEMA,
        )
        if not extracted.filter(is_oversized).count():
            return
        excerpts = extracted.filter(is_oversized).select("doc_id", "origin", "bytes")
        pieces = map_rows(
            extracted.filter(is_oversized),
            partial(_subdivide_pieces, repeats.length, next_window_count),
            _PIECES_SCHEMA,
        )


def _find_window_anchors(data: bytes, repeats: SubstringDedupConfig) -> np.ndarray:
    """Return the minimizer position for each window of ``data``, choosing the leftmost on a tie."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    width = 1
    while width < repeats.anchor_bytes:
        hashes = (
            (hashes[:-width] ^ (hashes[:-width] >> 15)) * _HASH_MULTIPLIER
            + hashes[width:]
        ) * _HASH_MULTIPLIER
        width *= 2
    minimizers = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
    n_positions = repeats.length - repeats.anchor_bytes + 1
    n_covered = 1
    while n_covered < n_positions:
        step = min(n_covered, n_positions - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered += step
    return minimizers & (2**31 - 1)


def _split_by_anchor(
    repeats: SubstringDedupConfig, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Split each text into pieces of consecutive windows that share an anchor."""

    def iter_piece_bounds(text: bytes) -> Iterator[tuple[int, int, int]]:
        for offset in range(0, len(text) - repeats.length + 1, _WINDOW_BATCH_SIZE):
            anchors = _find_window_anchors(
                text[offset : offset + _WINDOW_BATCH_SIZE + repeats.length - 1], repeats
            )
            boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()
            for start, stop in pairwise((0, *boundaries, len(anchors))):
                yield offset + start, offset + stop - 1 + repeats.length, offset + int(
                    anchors[start]
                )

    for doc_id, text in texts:
        yield from _build_piece_rows(
            doc_id, 0, text, iter_piece_bounds(text), repeats.anchor_bytes
        )


def _subdivide_pieces(
    length: int, windows: int, excerpts: Iterator[tuple]
) -> Iterator[tuple]:
    """Split pieces into runs of ``windows`` windows, counting backwards from the anchor.

    Identical windows fall into corresponding runs. The bytes shared by all windows of a full run become its anchor.
    """
    for doc_id, origin, anchor, data, _, _ in excerpts:
        last_start = len(data) - length
        bounds = (
            (
                max(run_anchor - windows + 1, 0),
                min(run_anchor, last_start) + length,
                run_anchor,
            )
            for run_anchor in range(anchor % windows, last_start + windows, windows)
        )
        yield from _build_piece_rows(doc_id, origin, data, bounds, length - windows + 1)


def _build_piece_rows(
    doc_id: int,
    origin: int,
    data: bytes,
    bounds: Iterable[tuple[int, int, int]],
    anchor_bytes: int,
) -> Iterator[tuple]:
    """Yield ``_PIECES_SCHEMA`` rows, merging consecutive identical pieces (periodic text) by extending ``reach``."""

    def hash_piece(piece: tuple[int, int, int]) -> bytes:
        return xxhash.xxh3_128_digest(data[piece[0] : piece[1]], piece[2] - piece[0])

    for digest, identical_pieces in groupby(bounds, hash_piece):
        start, end, anchor = next(identical_pieces)
        run_end = max((piece[1] for piece in identical_pieces), default=end)
        bucket = xxhash.xxh3_64_intdigest(data[anchor : anchor + anchor_bytes]) >> 1
        yield doc_id, origin, start, end, anchor, bucket, digest, run_end


def _find_duplicates_and_candidates(
    pieces: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicate pieces and, per excerpt, the distinct pieces that share a bucket with another."""
    distinct_pieces = store(
        pieces.groupBy("bucket", "digest").agg(
            ((F.count("*") > 1) | F.bool_or(F.col("reach") > F.col("end"))).alias(
                "repeated"
            ),
            F.min(F.struct("doc_id", "origin", "start", "end", "anchor")).alias(
                "first"
            ),
        )
    )
    bucket_sizes = store(
        distinct_pieces.groupBy("bucket")
        .agg(F.count("*").alias("n_rivals"))
        .filter("n_rivals > 1")
    )
    duplicate_ranges = pieces.join(
        distinct_pieces.filter("repeated"), "digest", "left_semi"
    ).select(
        "doc_id",
        (F.col("origin") + F.col("start")).alias("start"),
        (F.col("origin") + F.col("reach")).alias("end"),
    )
    piece_metadata = F.array(
        "first.start", "first.end", "first.anchor", "bucket", "n_rivals"
    )
    candidates_by_excerpt = distinct_pieces.join(bucket_sizes, "bucket").groupBy(
        "first.doc_id", "first.origin"
    )
    return duplicate_ranges, candidates_by_excerpt.agg(
        F.flatten(F.collect_list(piece_metadata)).alias("places")
    )


def _extract_pieces(excerpts: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, origin, data, piece_metadata in excerpts:
        for start, end, anchor, bucket, bucket_size in piece_metadata.reshape(
            -1, 5
        ).tolist():
            yield doc_id, origin + start, anchor - start, data[
                start:end
            ], bucket, bucket_size


def _sort_buckets(
    repeats: SubstringDedupConfig, excerpts: Iterator[tuple]
) -> Iterator[tuple]:
    for _, bucket in groupby(excerpts, itemgetter(4)):
        doc_ids, origins, anchors, pieces, _, _ = zip(*bucket)
        suffixes = [piece[anchor:] for piece, anchor in zip(pieces, anchors)]
        reversed_prefixes = [
            piece[:anchor][::-1] for piece, anchor in zip(pieces, anchors)
        ]
        for index, (backward_len, forward_len) in _compute_match_extents(
            suffixes, reversed_prefixes, repeats
        ).items():
            position = origins[index] + anchors[index]
            yield doc_ids[index], position - backward_len, position + forward_len


def _compute_match_extents(
    suffixes: Sequence[bytes],
    reversed_prefixes: Sequence[bytes],
    repeats: SubstringDedupConfig,
) -> dict[int, tuple[int, int]]:
    """Return how far matches of at least ``repeats.length`` bytes extend before and after each piece's anchor.

    Suffixes with a longest common prefix (LCP) of ``forward_len`` bytes form an interval of the suffix array. Within
    an interval, a piece's longest backward match is with one of its two neighbours in reversed-prefix order.
    """
    suffix_array = sort_suffixes(suffixes, repeats.anchor_bytes + _SHALLOW_DEPTH)
    lcp = [
        common_prefix_length(suffixes[a], suffixes[b])
        for a, b in pairwise(suffix_array)
    ]
    backward_rank = {
        index: rank
        for rank, index in enumerate(sort_suffixes(reversed_prefixes, _SHALLOW_DEPTH))
    }
    backward_lcp_cache: dict[tuple[int, int], int] = {}
    extents: dict[int, tuple[int, int]] = {}
    intervals = [(0, len(suffix_array))]
    while intervals:
        low, high = intervals.pop()
        forward_len = min(lcp[low : high - 1])
        min_backward_len = repeats.length - forward_len
        eligible = (
            index
            for index in suffix_array[low:high]
            if len(reversed_prefixes[index]) >= min_backward_len
        )
        for pair in pairwise(sorted(eligible, key=backward_rank.get)):
            if (backward_len := backward_lcp_cache.get(pair)) is None:
                backward_len = backward_lcp_cache[pair] = common_prefix_length(
                    reversed_prefixes[pair[0]], reversed_prefixes[pair[1]]
                )
            if backward_len >= min_backward_len:
                for index in pair:
                    # Child intervals are visited later; their matches extend further forward but no further backward.
                    extents[index] = (
                        max(backward_len, extents.get(index, (0, 0))[0]),
                        forward_len,
                    )
        splits = [
            low,
            *(i + 1 for i in range(low, high - 1) if lcp[i] == forward_len),
            high,
        ]
        intervals += (child for child in pairwise(splits) if child[1] - child[0] > 1)
    return extents


def _remove_ranges(texts: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, bounds in texts:
        spans: list[tuple[int, int]] = []
        for start, end in [] if bounds is None else bounds.reshape(-1, 2).tolist():
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        yield doc_id, len(text), spans, b"".join(
            text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
        )
