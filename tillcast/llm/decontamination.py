"""Detect documents that contain benchmark text, including partial, reformatted or lightly edited copies.

Matching is case-insensitive and collapses each run of non-alphanumeric characters into a single space.
:mod:`tillcast.llm.qgrams` searches every document in full for each benchmark item and for its passages at all
offsets, each within its edit budget. The corpus is scanned map-side and only matches are shuffled.
"""

import logging
import math
import unicodedata
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InvalidInputError
from tillcast.llm.corpus import map_rows, deduplicate_by_id, sanitize_utf8, exclude_ids
from tillcast.llm.qgrams import GAP, QGramIndex
from tillcast.llm.scratch import stored, workspace
from tillcast.session import create_local_dataframe, ensure_parallelism

_LOG = logging.getLogger(__name__)
_SPACE = ord(" ")
_UNSPACED_SCRIPTS = ("HALFWIDTH", "KHMER", "LAO", "MYANMAR", "THAI", "TIBETAN")
_CHUNK_CHARS = 1 << 18
_MATCHES_SCHEMA = (
    "doc_id long, item_id long, share double, start long, end long, edits int"
)


@dataclass(frozen=True)
class Matching:
    """Settings for fuzzy matching of benchmark items.

    Passages are sliding windows of ``passage_chars`` characters (about 13 words) with stride 1; a shorter item is a
    single passage. Up to ``error_rate`` of a passage or full item may be edited, provided ``q // 2`` shared q-grams
    remain. Items shorter than ``min_chars`` must match exactly and in full, at word boundaries. Items with no words,
    or with a single word shorter than ``q`` such as "yes", are skipped and counted in a warning.

    The benchmark is indexed and broadcast in shards of about ``shard_chars`` characters, each requiring one scan
    of the corpus. Sharding bounds memory use and does not change the result.
    """

    passage_chars: int = 80
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 30
    shard_chars: int = 500_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.q <= self.min_chars <= self.passage_chars
            or self.error_rate < 0
            or self.shard_chars < 1
        ):
            raise InvalidInputError(
                "Matching needs 0 < q <= min_chars <= passage_chars, and no negative setting"
            )

    def budget(self, n_chars: int) -> int:
        """Return the maximum edit distance for a passage of ``n_chars`` characters."""
        return max(
            min(int(self.error_rate * n_chars), (n_chars - self.q // 2) // self.q - 1),
            0,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Return one row per document and matched item: ``doc_id, item_id, share, edits, start, end``.

    ``share`` is the fraction of the item's passages found, or 1 if the full item matched. ``edits`` is the edit
    distance of the closest match. All matches lie between code points ``start`` and ``end`` of the original text.

    Null and empty texts on either side never match, and duplicate items count once. Documents are deduplicated
    by id, and those with a null id are dropped.
    """
    return _compute_leaks(
        deduplicate_by_id(docs.select("doc_id", "text")), benchmark, matching
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Aggregate :func:`find_leaks` per document into ``contaminated``, ``n_items`` and the maximum ``share``."""
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    leaks_by_doc = _compute_leaks(docs, benchmark, matching).groupBy("doc_id")
    leaks = leaks_by_doc.agg(F.count("*").alias("n"), F.max("share").alias("most"))
    return docs.join(leaks, "doc_id", "left").select(
        "doc_id",
        F.col("n").isNotNull().alias("contaminated"),
        F.coalesce("n", F.lit(0)).alias("n_items"),
        F.coalesce("most", F.lit(0.0)).alias("share"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: Matching = Matching()
) -> DataFrame:
    """Drop the documents matched by :func:`find_leaks`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_ids(
        docs, _compute_leaks(docs, benchmark, matching).select("doc_id").distinct()
    )


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, matching: Matching
) -> DataFrame:
    spark = docs.sparkSession
    texts = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), sanitize_utf8("text"))
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_utf8("text").alias("text")
    ).distinct()
    n_shards = math.ceil(
        (items.agg(F.sum(F.length("text"))).first()[0] or 0) / matching.shard_chars
    )
    folding_table = build_char_folding_table()
    matches = [create_local_dataframe(spark, [], _MATCHES_SCHEMA)]
    n_skipped = 0
    with workspace(spark, "benchmark-matches") as store:
        for shard in range(n_shards):
            shard_items = items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
            ).collect()
            eligible_items = list(
                _encode_eligible_items(shard_items, folding_table, matching)
            )
            n_skipped += len(shard_items) - len(eligible_items)
            if indexes := list(_build_indexes(eligible_items, matching)):
                # Use cloudpickle, as for task functions, so the index's code is shipped to executors too.
                broadcast = spark.sparkContext.broadcast(
                    cloudpickle.dumps((indexes, folding_table))
                )
                matches.append(
                    store(
                        map_rows(
                            texts,
                            partial(_search_documents, broadcast, matching.min_chars),
                            _MATCHES_SCHEMA,
                        )
                    )
                )
                broadcast.destroy()
        if n_skipped:
            _LOG.warning(
                "%d benchmark items are empty or one short word, and are not searched for",
                n_skipped,
            )
        leaks = reduce(DataFrame.union, matches).groupBy("doc_id", "item_id")
        summary = leaks.agg(
            F.max("share").alias("share"),
            F.min("edits").alias("edits"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
        return stored(summary, "benchmark-leaks")


def build_char_folding_table() -> np.ndarray:
    """Map each Basic Multilingual Plane character to its lowercase code point, or to a space if not alphanumeric."""
    return np.array(
        [
            ord(char.lower()[0] if char.isalnum() else " ")
            for char in map(chr, range(0x10000))
        ],
        np.uint32,
    )


def fold(
    text: str, folding_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a text's normalized code points and their original positions, in chunks of bounded size."""
    after_space = True
    for offset in range(0, len(text), _CHUNK_CHARS):
        code_points = np.frombuffer(
            text[offset : offset + _CHUNK_CHARS].encode("utf-32-le"), np.uint32
        )
        codes = np.where(
            code_points < len(folding_table),
            folding_table.take(code_points, mode="clip"),
            code_points,
        )
        non_space = codes != _SPACE
        keep_mask = non_space.copy()
        keep_mask[1:] |= non_space[:-1]
        keep_mask[0] |= not after_space
        after_space = not non_space[-1]
        positions = np.flatnonzero(keep_mask)
        yield codes[positions], positions + offset


def _is_word_separator(code: int) -> bool:
    """Check whether a word can end next to this code point. Always true in scripts written without spaces."""
    if code in (_SPACE, GAP):
        return True
    return unicodedata.east_asian_width(chr(code)) == "W" or unicodedata.name(
        chr(code), ""
    ).startswith(_UNSPACED_SCRIPTS)


def _encode_eligible_items(
    items: Iterable[tuple], folding_table: np.ndarray, matching: Matching
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each item's id and normalized code points, skipping items that are empty or a single short word."""
    for item_id, text in items:
        codes = np.concatenate([chunk for chunk, _ in fold(f"{text} ", folding_table)])[
            :-1
        ]
        if (
            len(codes) >= matching.q
            or len(codes) > 1
            and any(map(_is_word_separator, codes.tolist()))
        ):
            yield item_id, codes


def _build_indexes(
    items: Iterable[tuple], matching: Matching
) -> Iterator[tuple[QGramIndex, tuple]]:
    """Yield q-gram indexes over the full items and their passages, with the item id of each pattern.

    An item shorter than ``q`` is indexed as a single gram, so each such length needs its own index.
    """
    patterns_by_q = defaultdict(list)
    for item_id, codes in items:
        for length in {min(matching.passage_chars, len(codes)), len(codes)}:
            budget = matching.budget(length) if length >= matching.min_chars else 0
            patterns_by_q[min(matching.q, length)].append(
                (item_id, codes, budget, length)
            )
    for q, patterns in patterns_by_q.items():
        item_ids, codes, budgets, lengths = zip(*patterns)
        yield QGramIndex(codes, budgets, q, lengths), item_ids


def _chunk_texts(
    texts: Iterator[tuple], overlap: int, folding_table: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Concatenate ``GAP``-terminated texts and yield overlapping chunks of code points, positions and document ids."""
    gap = np.array([GAP], np.uint32)
    placeholder = np.zeros(len(gap), np.int64)
    parts, n_buffered = [(gap, placeholder, placeholder)], 0
    for doc_id, text in texts:
        for codes, positions in fold(text, folding_table):
            parts.append((codes, positions, np.full(len(codes), doc_id)))
            n_buffered += len(codes) + len(gap)
            if n_buffered >= _CHUNK_CHARS:
                chunk = [np.concatenate(column) for column in zip(*parts)]
                yield chunk
                parts, n_buffered = [tuple(column[-overlap:] for column in chunk)], 0
        if text:
            parts.append((gap, placeholder, placeholder))
    yield [np.concatenate(column) for column in zip(*parts)]


@dataclass
class _PatternMatch:
    """Accumulated matches of one pattern in one document. ``passages`` is a bitmask of the matched offsets."""

    passages: int = 0
    start: float = math.inf
    end: int = 0
    edits: float = math.inf

    def add(self, offset: int, start: int, end: int, edits: int) -> None:
        self.passages |= 1 << offset
        self.start, self.end, self.edits = (
            min(self.start, start),
            max(self.end, end),
            min(self.edits, edits),
        )


def _search_documents(
    shared: Broadcast, min_chars: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield one row per document and matched pattern, buffering matches until the document's last chunk."""
    indexes, folding_table = cloudpickle.loads(shared.value)
    # The overlap ensures that every match, plus the character on each side, fits within one chunk.
    overlap = max(index.longest_match for index, _ in indexes) + 1
    matches: dict[tuple, _PatternMatch] = defaultdict(_PatternMatch)
    first_passages = [index.first_passages.tolist() for index, _ in indexes]
    for codes, positions, doc_ids in _chunk_texts(texts, overlap, folding_table):
        for index_id, (index, _) in enumerate(indexes):
            for passage, start, end, edits in index.search(codes):
                pattern = bisect_right(first_passages[index_id], passage) - 1
                if (
                    index.lengths.item(pattern) >= min_chars
                    or _is_word_boundary(codes, start)
                    and _is_word_boundary(codes, end)
                ):
                    span = positions.item(start), positions.item(end - 1) + 1
                    matches[doc_ids.item(start), index_id, pattern].add(
                        passage - first_passages[index_id][pattern], *span, edits
                    )
        for doc_id, index_id, pattern in [
            key for key in matches if codes[-1] == GAP or key[0] != doc_ids[-1]
        ]:
            match, (index, item_ids) = (
                matches.pop((doc_id, index_id, pattern)),
                indexes[index_id],
            )
            share = match.passages.bit_count() / index.n_passages[pattern]
            yield doc_id, item_ids[pattern], share, match.start, match.end, match.edits


def _is_word_boundary(codes: np.ndarray, position: int) -> bool:
    """Check for a word boundary just before ``position``. Chunk edges are left to the overlapping chunk."""
    return 0 < position < len(codes) and any(
        map(_is_word_separator, codes[position - 1 : position + 1].tolist())
    )
