"""Test that the additive model fitted on daily aggregates matches a fit on the raw rows."""

from datetime import timedelta

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tests.awkward_tables import wavy
from tests.support import (
    DAILY_SCHEMA,
    SPLIT_ROWS_SCHEMA,
    make_daily_rows,
    day,
    make_split_rows,
    read_pandas_table,
    collect_sorted_rows,
    append_parquet,
    table,
)
from tillcast.errors import NotEnoughDataError
from tillcast.operators.backtest import Backtest, plan_backtest
from tillcast.plans import regression
from tillcast.queries import regression as reports
from tillcast.sources.tables import read_table, table_location


def assert_matches_brute_force(predictions, history, changepoint_prior=0.5):
    y = history.y.to_numpy(float)
    expected = (
        brute_force.additive_forecast(history, predictions.ds, changepoint_prior)
        if np.ptp(y)
        else y[0]
    )
    assert predictions.yhat.to_numpy() == approx(expected, abs=2e-4 * np.abs(y).max())


def read_train_rows(data_dir):
    return read_pandas_table(data_dir, "split_rows").query("split == 'train'")


def test_pooled_fit_and_components(spark, any_dir):
    predictions = (
        reports.additive_fit_pooled(spark, any_dir).toPandas().sort_values("ds")
    )
    train = read_train_rows(any_dir)
    assert_matches_brute_force(predictions, train)
    assert (
        dict(zip(predictions.ds, predictions.n_rows))
        == train.ds.value_counts().to_dict()
    )
    assert (
        predictions.trend + predictions.yearly + predictions.weekly
    ).to_numpy() == approx(predictions.yhat.to_numpy())
    assert predictions.weekly[:7].sum() == approx(
        0, abs=1e-6
    ) and predictions.weekly.iloc[7] == approx(predictions.weekly.iloc[0])


def test_pooled_backtest_and_metrics(spark, data_dir, output):
    result = regression.train_additive(
        spark, table_location(data_dir, "split_rows"), output
    )
    pairs = read_table(spark, f"{output}/backtest").toPandas()
    train = read_train_rows(data_dir)
    assert (
        pairs.cutoff.nunique() == ((train.ds.max() - train.ds.min()).days - 365) // 90
    )
    for cutoff, predictions in pairs.groupby("cutoff"):
        assert (
            len(predictions)
            == train.ds.between(cutoff + timedelta(1), cutoff + timedelta(90)).sum()
        )
        assert_matches_brute_force(predictions, train[train.ds <= cutoff])

    pairs = pairs.sort_values("horizon")
    horizon_mae = (pairs.y - pairs.yhat).abs().groupby(pairs.horizon).transform("mean")
    expected = (
        horizon_mae.rolling(len(pairs) // 10)
        .mean()
        .groupby(pairs.horizon)
        .last()
        .dropna()
    )
    assert dict(collect_sorted_rows(result.table, "horizon", "mae")) == approx(
        expected.to_dict()
    )


def test_per_series_forecasts_and_backtests(spark, any_dir):
    all_forecasts = reports.additive_forecast_per_series(spark, any_dir).toPandas()
    forecasts = dict(iter(all_forecasts.groupby(["family", "branch"])))
    pairs = reports.additive_backtest_per_series(spark, any_dir).toPandas()
    backtests = dict(iter(pairs.groupby(["family", "branch", "cutoff"])))
    assert forecasts and backtests
    for series_key, history in read_pandas_table(any_dir, "daily_history").groupby(
        ["family", "branch"]
    ):
        last_date = history.ds.max()
        if len(history) > 100 and (last_date - history.ds.min()).days >= 365:
            predictions = forecasts.pop(series_key)
            assert sorted(predictions.ds) == [
                last_date + timedelta(step) for step in range(1, 91)
            ]
            assert_matches_brute_force(predictions, history)
        cutoff = last_date - timedelta(90)
        while len(train := history[history.ds <= cutoff]) > 365:
            held_out = history[
                history.ds.between(cutoff + timedelta(1), cutoff + timedelta(90))
            ]
            if len(held_out):
                predictions = backtests.pop((*series_key, cutoff))
                assert sorted(zip(predictions.ds, predictions.y)) == sorted(
                    zip(held_out.ds, held_out.y.astype(float))
                )
                assert_matches_brute_force(predictions, train)
            cutoff -= timedelta(90)
    assert not forecasts and not backtests


def test_backtest_cutoffs_adjust_for_date_gaps(spark):
    daily_df = table(
        spark, make_daily_rows("a", "b", [*range(500), *range(800, 900)]), DAILY_SCHEMA
    )
    assert collect_sorted_rows(plan_backtest(daily_df), "cutoff") == [
        (day(409),),
        (day(719),),
        (day(809),),
    ]
    short_horizon_df = plan_backtest(
        daily_df, Backtest(initial=450, period=40, horizon=30)
    )
    assert collect_sorted_rows(short_horizon_df, "cutoff", "n_test") == [
        (day(469), 30),
        (day(789), 20),
        (day(829), 30),
        (day(869), 30),
    ]


def track_repartitioned_days(spark, monkeypatch):
    """Patch ``repartition`` and return a list that records the history entry counts of each shuffled DataFrame."""
    dataframe_cls, counts = type(spark.range(0)), []
    repartition = dataframe_cls.repartition

    def repartition_spy(df, *args):
        history_columns = [
            name for name, dtype in df.dtypes if dtype.startswith("array<struct<ds")
        ]
        counts.extend(
            df.selectExpr(f"sum(size({name}))").first()[0] for name in history_columns
        )
        return repartition(df, *args)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    return counts


def test_tuned_forecast_repartitions_each_history_once(
    spark, tmp_path, output, monkeypatch
):
    rows = make_daily_rows("a", "b", range(700), wavy) + make_daily_rows(
        "too short to backtest", "b", range(400), wavy
    )
    source = append_parquet(spark, rows, DAILY_SCHEMA, tmp_path / "daily")
    repartitioned_days = track_repartitioned_days(spark, monkeypatch)
    assert (
        regression.forecast_additive(spark, source, output, tune=True).report["series"]
        == 2
    )
    assert sum(repartitioned_days) == 700


def test_fit_requires_at_least_two_dates(spark):
    df = table(spark, make_split_rows("train", "a", [0.1, 0.1]) * 3, SPLIT_ROWS_SCHEMA)
    assert (
        collect_sorted_rows(regression.fit_pooled_curve(df), "yhat", "yearly", "weekly")
        == [(0.1, 0, 0)] * 2
    )
    with pytest.raises(NotEnoughDataError, match="at least two dates"):
        regression.fit_pooled_curve(df.where(df.ds == day(0)))
