"""Test row positions, blocks and windows over a global ordering that is never collected into one partition."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    SPLIT_ROWS_SCHEMA,
    day,
    make_split_rows,
    collect_sorted_rows,
    table,
)
from tillcast.errors import NotEnoughDataError
from tillcast.operators import ordering, splits
from tillcast.operators.features import add_features, add_pooled_features


def make_skewed_split(spark, n_rows):
    """Build a single split where half the rows share a date and ``y`` equals the row's pooled position."""
    return spark.range(n_rows, numPartitions=5).select(
        F.lit("train").alias("split"),
        F.format_string("%07d", "id").alias("file_name"),
        F.date_add(
            F.lit(day(0)),
            F.greatest((F.col("id") - n_rows // 2) / 100, F.lit(0)).cast("int"),
        ).alias("ds"),
        F.col("id").cast("double").alias("y"),
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.sets(
        st.tuples(
            st.sampled_from(["train", "val"]), st.integers(0, 3), st.text(max_size=3)
        ),
        max_size=80,
    )
)
def test_pooled_order_sorts_by_date_then_code_points(spark, keys):
    df = table(
        spark,
        [(split, day(d), name) for split, d, name in keys],
        "split string, ds date, file_name string",
    )
    expected = [
        (split, pos, day(d), name)
        for split in ("train", "val")
        for pos, (_, d, name) in enumerate(
            sorted(key for key in keys if key[0] == split)
        )
    ]
    assert (
        collect_sorted_rows(
            ordering.pooled_order(df), "split", "pos", "ds", "file_name"
        )
        == expected
    )


def test_skewed_date_is_distributed_across_ranges(spark):
    ranged_df = ordering.with_pooled_ranges(make_skewed_split(spark, 300_000))
    assert (
        ranged_df.groupBy(ordering.RANGE_COLUMN).count().agg(F.max("count")).first()[0]
        < 3000
    )
    assert (
        ordering.pooled_order(make_skewed_split(spark, 300_000))
        .filter("pos = y")
        .count()
        == 300_000
    )


def test_pooled_features_cross_block_boundaries(spark):
    features_df = add_pooled_features(make_skewed_split(spark, 20_000))
    expected_condition = "pos = y AND lag_14 = greatest(y - 14, 0) AND roll_mean_14 = if(y < 14, 0, y - 7.5)"
    assert features_df.selectExpr(
        "count(*)", f"count_if({expected_condition})"
    ).first() == (20_000, 20_000)


def test_block_number_splits_at_exact_positions(spark):
    ranged_df = ordering.with_pooled_ranges(make_skewed_split(spark, 5000))
    block = ordering.block_number(
        ranged_df, ["ds", "file_name"], lambda n: [0, 17, 17, 2600, n - 1, n]
    )
    assert collect_sorted_rows(ranged_df.groupBy(block).agg(F.min("y"))) == [
        (1, 0),
        (3, 17),
        (4, 2600),
        (5, 4999),
    ]


def test_lags_cross_files_only_when_pooled(spark):
    df = table(
        spark,
        make_split_rows("train", "A", [1, 2, 3])
        + make_split_rows("train", "B", [10, 20, 30]),
        SPLIT_ROWS_SCHEMA,
    )
    assert [lag for _, lag in collect_sorted_rows(add_features(df), "y", "lag_1")] == [
        0,
        1,
        2,
        0,
        10,
        20,
    ]
    assert [
        lag for _, lag in collect_sorted_rows(add_pooled_features(df), "y", "lag_1")
    ] == [0, 10, 20, 1, 2, 3]


def test_folds_hold_out_the_last_five_sixths(spark):
    df = table(spark, make_split_rows("train", "A", range(100)), SPLIT_ROWS_SCHEMA)
    held_out_df = (
        splits.expanding_folds(df)
        .filter("role = 'held_out'")
        .groupBy("fold")
        .agg(F.min("pos"), F.max("pos"))
    )
    assert collect_sorted_rows(held_out_df) == [
        (0, 20, 35),
        (1, 36, 51),
        (2, 52, 67),
        (3, 68, 83),
        (4, 84, 99),
    ]
    with pytest.raises(NotEnoughDataError, match="at least 6 train rows"):
        splits.expanding_folds(df.filter("y < 5"))
