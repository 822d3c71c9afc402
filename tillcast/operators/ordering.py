"""Compute exact global row positions without a single-partition sort.

The sort order is divided into ranges of bounded size. A row's position is the number of rows in preceding
ranges plus its rank within its own. The range is a pure function of the row, so positions are deterministic
across task retries, and a hot date or any other repeated value can be split across ranges.
"""

import bisect
import itertools
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillcast.functions.numeric import count_at_most
from tillcast.session import create_local_dataframe, task_count

RANGE_COLUMN = "range_no"
SHUFFLE_KEY = "shuffle_key"
POOLED_SORT_KEY = ("ds", "file_name")

_RANGES_PER_TASK = 4
_MIN_RANGE_BITS, _MAX_RANGE_BITS = 8, 16
_MIN_RANGE_ROWS, _MAX_RANGE_ROWS = 1000, 1_000_000
_SAMPLES_PER_RANGE = 16


def _range_bits(spark: SparkSession) -> int:
    target_bits = (_RANGES_PER_TASK * task_count(spark) - 1).bit_length()
    return min(max(target_bits, _MIN_RANGE_BITS), _MAX_RANGE_BITS)


def _max_rows_per_range(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a range is considered skewed."""
    target_rows = n_rows // (_RANGES_PER_TASK * task_count(spark))
    return min(max(target_rows, _MIN_RANGE_ROWS), _MAX_RANGE_ROWS)


def _key_array(json_keys: Sequence[str], key_schema: StructType) -> Column:
    """Build a constant array of structs from JSON-encoded keys."""
    return F.from_json(F.lit(f"[{','.join(json_keys)}]"), ArrayType(key_schema))


def with_pooled_ranges(df: DataFrame) -> DataFrame:
    """Add ``RANGE_COLUMN``, which is non-decreasing in ``POOLED_SORT_KEY`` order.

    Each date is one range. If any date is skewed, dates are further split by file name to avoid straggler tasks.
    """
    return _assign_ranges(
        df,
        _row_count_if_skewed(df.sparkSession, _collect_range_sizes(_assign_ranges(df))),
    )


def _assign_ranges(df: DataFrame, n_rows_if_skewed: int = 0) -> DataFrame:
    range_no = F.shiftleft(F.unix_date("ds").cast("long"), _MAX_RANGE_BITS)
    if n_rows_if_skewed:
        range_no += _quantile_bucket(df.select(*POOLED_SORT_KEY), n_rows_if_skewed)
    # Make the range non-nullable so that joins do not re-evaluate it in an inferred null filter.
    return df.withColumn(RANGE_COLUMN, F.coalesce(range_no, F.lit(0)))


def _collect_range_sizes(ranged_df: DataFrame) -> list[tuple[str, int, int]]:
    """Collect sorted row counts per split and range. The date span and ``_MAX_RANGE_BITS`` bound the result size."""
    return sorted(ranged_df.groupBy("split", RANGE_COLUMN).count().collect())


def _row_count_if_skewed(
    spark: SparkSession, daily_counts: Sequence[tuple[str, int, int]]
) -> int:
    """Return the total row count if any date exceeds the per-range row limit, otherwise 0."""
    sizes = [size for _, _, size in daily_counts]
    return (
        sum(sizes)
        if max(sizes, default=0) > _max_rows_per_range(spark, sum(sizes))
        else 0
    )


def _quantile_bucket(keys_df: DataFrame, n_rows: int) -> Column:
    """Return each key's quantile bucket, found by binary search over sampled boundaries.

    The sample has at most about a million keys. It only affects load balancing, never the results.
    """
    bits = _range_bits(keys_df.sparkSession)
    key = F.struct(*keys_df.columns)
    sample = keys_df.sample(min(1.0, (_SAMPLES_PER_RANGE << bits) / n_rows), seed=0)
    bounds_expr = f"transform(sequence(1L, {(1 << bits) - 1}L), i -> to_json(keys[i * size(keys) div {1 << bits}]))"
    bounds = (
        sample.agg(F.sort_array(F.collect_list(key)).alias("keys"))
        .selectExpr(bounds_expr)
        .first()[0]
    )
    return count_at_most(_key_array(bounds, keys_df.schema), key, bits)


def with_shuffle_ranges(df: DataFrame, id_cols: Sequence[str], seed: int) -> DataFrame:
    """Add ``SHUFFLE_KEY``, a seeded hash of ``id_cols``, and its leading bits as ``RANGE_COLUMN``.

    Ordering by ``SHUFFLE_KEY`` and then ``id_cols`` gives a pseudorandom permutation independent of input row order.
    """
    hashed = df.withColumn(SHUFFLE_KEY, F.xxhash64(F.lit(seed).cast("long"), *id_cols))
    return hashed.withColumn(
        RANGE_COLUMN, F.shiftright(SHUFFLE_KEY, 64 - _range_bits(df.sparkSession))
    )


def add_row_positions(
    ranged_df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``pos``, each row's zero-based position within its ``group_cols`` group, and drop ``RANGE_COLUMN``.

    The rows are shuffled once: the ranking and the join to the range offsets share a partitioning.
    """
    partition_cols = [RANGE_COLUMN, *group_cols]
    preceding = (
        Window.partitionBy(*group_cols)
        .orderBy(RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        ranged_df.groupBy(*partition_cols)
        .count()
        .select(*partition_cols, F.sum("count").over(preceding).alias("offset"))
    )
    return _positions(ranged_df, offsets, partition_cols, order_by)


def _positions(
    ranged_df: DataFrame,
    offsets: DataFrame,
    partition_cols: list[str],
    order_by: Sequence[str],
) -> DataFrame:
    ranked = ranged_df.withColumn(
        "pos",
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
    )
    position = F.coalesce("offset", F.lit(0)) + F.col("pos") - 1
    return (
        ranked.join(offsets, partition_cols)
        .withColumn("pos", position)
        .drop(RANGE_COLUMN, "offset")
    )


def block_number(
    ranged_df: DataFrame,
    order_by: Sequence[str],
    get_boundaries: Callable[[int], Sequence[int]],
) -> Column:
    """Return an expression for a row's block number: the count of block boundaries at or before it.

    ``get_boundaries`` maps the row count to a short list of positions at which a new block starts. Only ranges
    containing a boundary are sorted, and only the boundary keys are collected; evaluating the expression
    requires no shuffle. ``order_by`` must uniquely identify each row.
    """
    sizes = sorted(ranged_df.groupBy(RANGE_COLUMN).count().collect())
    offsets = [0, *itertools.accumulate(size for _, size in sizes)]
    boundaries = []
    for position in get_boundaries(offsets[-1]):
        if position < offsets[-1]:
            index = bisect.bisect_right(offsets, position) - 1
            boundaries.append(
                (sizes[index][RANGE_COLUMN], position - offsets[index] + 1)
            )
    if not boundaries:
        return F.lit(0)

    ranges, ranks = zip(*boundaries)
    candidates = (
        ranged_df.filter(F.col(RANGE_COLUMN).isin(*ranges))
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(RANGE_COLUMN).orderBy(*order_by)),
        )
        .filter(F.col("rank").isin(*ranks))
        .select(RANGE_COLUMN, "rank", F.to_json(F.struct(*order_by)))
    )
    key_lookup = {(range_no, rank): key for range_no, rank, key in candidates.collect()}
    boundary_keys = _key_array(
        [key_lookup[boundary] for boundary in boundaries],
        ranged_df.select(*order_by).schema,
    )
    return sum(
        (F.struct(*order_by) >= boundary_keys[i]).cast("int")
        for i in range(len(boundaries))
    )


def pooled_order(df: DataFrame) -> DataFrame:
    """Add ``pos``, each row's position across all files in its split, ordered by date and then file name.

    A single count by split and date detects skew and, if there is none, also provides the range offsets.
    """
    ranged_df = _assign_ranges(df)
    sizes = _collect_range_sizes(ranged_df)
    if n_rows_if_skewed := _row_count_if_skewed(df.sparkSession, sizes):
        ranged_df = _assign_ranges(df, n_rows_if_skewed)
        sizes = _collect_range_sizes(ranged_df)
    offsets, running_counts = [], Counter()
    for split, range_no, size in sizes:
        offsets.append(
            {RANGE_COLUMN: range_no, "split": split, "offset": running_counts[split]}
        )
        running_counts[split] += size
    offsets = create_local_dataframe(
        df.sparkSession, offsets, f"{RANGE_COLUMN} bigint, split string, offset bigint"
    )
    return _positions(
        ranged_df, F.broadcast(offsets), [RANGE_COLUMN, "split"], POOLED_SORT_KEY
    )


def build_overlapping_blocks(
    ordered_df: DataFrame, before: int, after: int = 0, block_size: int = 2048
) -> DataFrame:
    """Divide pooled sequences into numbered ``block``s of ``block_size`` rows that overlap adjacent blocks.

    Each block also receives the ``before`` rows that precede it and the ``after`` rows that follow, so
    lags and leads can be computed per block. ``is_own`` is false on these replicated rows.
    """
    block_size = max(block_size, before + after)
    first_block = f"greatest(pos - {after}, 0) div {block_size}"
    last_block = f"(pos + {before}) div {block_size}"
    replicated = ordered_df.withColumn(
        "block", F.explode(F.sequence(F.expr(first_block), F.expr(last_block)))
    )
    return replicated.withColumn(
        "is_own", F.col("block") == F.expr(f"pos div {block_size}")
    )
