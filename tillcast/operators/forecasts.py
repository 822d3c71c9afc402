"""Operators for issued forecasts: one row per forecast, where array element h predicts day ``cutoff + h``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEYS
from tillcast.functions.numeric import is_finite

# The date comes first in keys because Spark sorts faster on a leading date than on a string.
_PREDICTION_KEY = ("ds", *SERIES_KEYS, "model_name")


def explode_predictions(forecasts: DataFrame) -> DataFrame:
    """Explode ``yhat`` to one row per finite value, deriving ``horizon`` and ``ds`` from its original index."""
    other_cols = [name for name in forecasts.columns if name != "yhat"]
    exploded = forecasts.filter(F.isnotnull("cutoff")).select(
        *other_cols, F.posexplode("yhat").alias("horizon", "yhat")
    )
    return (
        exploded.filter(is_finite(F.col("yhat")))
        .withColumn("horizon", F.col("horizon") + 1)
        .withColumn("ds", F.date_add("cutoff", "horizon"))
    )


def join_actuals(
    predictions: DataFrame, daily: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the actual ``y`` to each prediction. Having the date in the join key reduces skew from hot series."""
    actuals = daily.select(*SERIES_KEYS, "ds", F.col("y").cast("double").alias("y"))
    return predictions.join(actuals, ["ds", *SERIES_KEYS], how)


def build_forecast_pairs(
    forecasts: DataFrame, daily: DataFrame, how: str = "inner"
) -> DataFrame:
    """Deduplicate forecasts by ``forecast_id``, join their predictions to actuals and add ``residual``."""
    predictions = explode_predictions(forecasts.dropDuplicates(["forecast_id"]))
    return join_actuals(predictions, daily, how).withColumn(
        "residual", F.col("y") - F.col("yhat")
    )


def deduplicate_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the most recently issued prediction per model, series, cutoff and date."""
    return _top_row_per_key(
        predictions, [*_PREDICTION_KEY, "cutoff"], ["issued_at", "forecast_id"]
    )


def newest_predictions(predictions: DataFrame) -> DataFrame:
    """Keep the prediction with the latest cutoff per model, series and date, regardless of arrival order."""
    return _top_row_per_key(
        predictions, list(_PREDICTION_KEY), ["cutoff", "issued_at", "forecast_id"]
    )


def _top_row_per_key(
    predictions: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Keep the top row per key. Uses an aggregate rather than a window to reduce duplicates before the shuffle."""
    grouped = predictions.dropna(subset=list(SERIES_KEYS)).groupBy(*keys)
    return grouped.agg(F.max(F.struct(*order_by, "yhat")).alias("winner")).select(
        *keys, "winner.*"
    )
