"""Test error metrics against hand-computed cases and check the error bounds of sketch-based profiles."""

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from tests.support import connect_duckdb, read_pandas_table, collect_sorted_rows, table
from tillcast.operators import profiles
from tillcast.operators.daily import to_dated_sales
from tillcast.queries import (
    accuracy,
    accuracy_sql,
    preparation,
    preparation_sql,
    splitting,
)
from tillcast.sources.tables import read_standard_table

PAIRS_SCHEMA = "model_name string, horizon int, y double, yhat double"


def assert_near_rank(value: float, values: np.ndarray, pct: int) -> None:
    target_rank = len(values) * pct / 100
    tolerance = 0.001 * len(values) + 1
    assert value in values
    assert (
        (values < value).sum() + 1 - tolerance
        <= target_rank
        <= (values <= value).sum() + tolerance
    )


def test_stage_size_estimates_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        f"""SELECT period, sum(n_lines), count(DISTINCT (family, branch)), count(*)
        FROM (SELECT *, unnest([strftime(ds, '%Y-%m'), 'all']) AS period FROM {preparation_sql.daily_totals()})
        GROUP BY period ORDER BY period"""
    )
    for actual, expected in zip(
        collect_sorted_rows(preparation.approx_stage_sizes(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == approx(
            expected[2:], rel=0.05, abs=2
        )


def test_stage_size_estimates_ignore_duplicates_and_row_order(spark, data_dir):
    sales_df = to_dated_sales(read_standard_table(spark, data_dir, "till_lines"))
    duplicated_df = (
        sales_df.union(sales_df).repartition(3).sortWithinPartitions(F.desc("ds"))
    )
    estimates = [
        collect_sorted_rows(profiles.estimate_stage_sizes(df).drop("n_lines"))
        for df in (sales_df, duplicated_df)
    ]
    assert estimates[0] == estimates[1]


def test_sales_quantiles_are_within_rank_error_bound(spark, data_dir):
    groups = read_pandas_table(data_dir, "split_rows").groupby(["split", "family"]).y
    actual = splitting.approx_daily_sales_quantiles(spark, data_dir).collect()
    assert len(actual) == 5 * groups.ngroups
    for row in actual:
        values = groups.get_group((row.split, row.family)).to_numpy()
        assert (row.n, row.y_min, row.y_max) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert_near_rank(row.y_quantile, values, row.pct)


def test_residual_quantiles_are_within_rank_error_bound(spark, data_dir):
    pairs = (
        connect_duckdb(data_dir)
        .sql(accuracy_sql.FORECAST_VS_ACTUAL)
        .df()
        .dropna(subset="residual")
    )
    groups = pairs.groupby(["model_name", "horizon"]).residual
    quantiles_df = accuracy.approx_error_quantiles(spark, data_dir)
    assert quantiles_df.count() == 3 * groups.ngroups
    for row in quantiles_df.collect():
        assert_near_rank(
            row.residual,
            groups.get_group((row.model_name, row.horizon)).to_numpy(),
            row.pct,
        )


def test_quantiles_stay_within_error_bound_after_merging_many_sketches(spark):
    values_df = spark.range(1_000_000, numPartitions=40).selectExpr(
        "1 AS key", "double(id * 7919 % 1000000) AS value"
    )
    for pct, value in collect_sorted_rows(
        profiles.quantiles(values_df, ["key"], "value", (1, 25, 99)), "pct", "quantile"
    ):
        assert abs(value - pct * 10_000) <= 1000
