"""Accuracy reports that compare issued forecasts and simple baselines with actual sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEYS
from tillcast.operators import evaluation, forecasts, profiles
from tillcast.sources.tables import read_standard_table


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_standard_table(
        spark, data_dir, "issued_forecasts"
    ), read_standard_table(spark, data_dir, "daily_history")


def _read_forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.build_forecast_pairs(*_read_inputs(spark, data_dir))


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join every issued prediction to the actual sales for its date. Missing actuals are null."""
    pairs_df = forecasts.build_forecast_pairs(
        *_read_inputs(spark, data_dir), how="left"
    )
    return pairs_df.select(
        "forecast_id",
        "horizon",
        "model_name",
        *SERIES_KEYS,
        "cutoff",
        "ds",
        "y",
        "yhat",
        "residual"
    )


def baseline_mae_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of four baseline forecasts on each split, as a benchmark for trained models."""
    return evaluation.baseline_errors(
        read_standard_table(spark, data_dir, "split_rows")
    )


def multi_horizon_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of seven-day forecasts for each step, with the overall MAE as step 0."""
    issued_df, daily_df = _read_inputs(spark, data_dir)
    pairs_df = forecasts.build_forecast_pairs(
        issued_df.filter(F.size("yhat") == 7), daily_df
    )
    return evaluation.mae_by_step(pairs_df, ["model_name"], step="horizon")


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and SMAPE by horizon, over a rolling window of 10% of each model's predictions."""
    return evaluation.horizon_metrics(
        _read_forecast_pairs(spark, data_dir), ["model_name"]
    )


def error_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's error by series, by family, by branch and overall."""
    return evaluation.error_rollup(_read_forecast_pairs(spark, data_dir))


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten series with the highest MAE for each model."""
    return evaluation.worst_series(_read_forecast_pairs(spark, data_dir))


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate model for each series, comparing only forecast points shared by all its models."""
    issued_df, daily_df = _read_inputs(spark, data_dir)
    predictions_df = forecasts.deduplicate_predictions(
        forecasts.explode_predictions(issued_df)
    )
    return evaluation.best_models(forecasts.join_actuals(predictions_df, daily_df))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each model's historical residuals at every horizon."""
    quantiles_df = profiles.quantiles(
        _read_forecast_pairs(spark, data_dir),
        ["model_name", "horizon"],
        "residual",
        (10, 50, 90),
    )
    return quantiles_df.selectExpr(
        "model_name", "horizon", "pct", "n", "quantile AS residual"
    )
