"""Batch inference jobs that apply a saved model without retraining it."""

from pyspark.sql import SparkSession

from tillcast.columns import FILE_KEYS
from tillcast.models.linear import LinearModel
from tillcast.models.network import Network
from tillcast.models.sequence import SequenceModel
from tillcast.operators.daily import ELIGIBLE_AFTER_DAYS, filter_eligible_series
from tillcast.operators.evaluation import explode_steps, mae_per_split
from tillcast.operators.features import add_features
from tillcast.plans.result import JobResult, finish
from tillcast.sources import tables
from tillcast.sources.series_csv import read_daily
from tillcast.sources.split_rows import read_split_rows


def score_linear(
    spark: SparkSession, source: str, output: str, weights: str
) -> JobResult:
    """Predict every day of a split dataset one step ahead, using the linear model saved at ``weights``."""
    model = LinearModel.from_table(
        tables.read_table(spark, weights, tables.MODEL_WEIGHTS)
    )
    scored_df = model.score(
        add_features(read_split_rows(spark, source), model.features)
    )
    predictions_df = tables.write_table(
        scored_df.select(*FILE_KEYS, "ds", "y", "yhat"), output
    )
    return finish("score linear", predictions_df, mae=mae_per_split(predictions_df))


def score_network(
    spark: SparkSession, source: str, output: str, weights: str, network: Network
) -> JobResult:
    """Predict every window of a split dataset, using the trained network and scaler saved at ``weights``."""
    model = SequenceModel.from_table(
        tables.read_table(spark, weights, tables.MODEL_WEIGHTS), network
    )
    predictions_df = tables.write_table(
        explode_steps(model.score(read_split_rows(spark, source))), output
    )
    return finish(
        f"score {network.name}", predictions_df, mae=mae_per_split(predictions_df)
    )


def forecast_linear(
    spark: SparkSession,
    source: str,
    output: str,
    weights: str,
    horizon: int = 90,
    more_than: int = ELIGIBLE_AFTER_DAYS,
) -> JobResult:
    """Forecast each eligible series of a daily table, using the linear model saved at ``weights``."""
    model = LinearModel.from_table(
        tables.read_table(spark, weights, tables.MODEL_WEIGHTS)
    )
    forecasts_df = model.forecast(
        filter_eligible_series(read_daily(spark, source), more_than), horizon
    )
    stored_df = tables.write_table(forecasts_df, output)
    return finish("forecast linear", stored_df, series=stored_df.count() // horizon)
