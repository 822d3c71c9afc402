"""Train and evaluate the Lasso and the additive model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS, SERIES_KEYS, TRAIN, VAL
from tillcast.errors import NotEnoughDataError
from tillcast.models import additive, lasso, linear
from tillcast.models.curve import CHANGEPOINT_PRIOR, SEASONS
from tillcast.operators.backtest import Backtest, ObservedDaysBacktest
from tillcast.operators.evaluation import errors_by, horizon_metrics
from tillcast.operators.features import FeatureSet, add_features, add_pooled_features
from tillcast.operators.fragments import FragmentRule
from tillcast.operators.splits import SplitRule, filter_splits
from tillcast.plans.result import JobResult, finish
from tillcast.plans.splitting import build_split_dataset
from tillcast.session import create_local_dataframe
from tillcast.sources import tables
from tillcast.sources.exports import SalesCsv
from tillcast.sources.series_csv import read_daily
from tillcast.sources.split_rows import measure_splits, read_split_rows, require_splits
from tillcast.sources.weights import tensors_to_dataframe

_WEEKLY_LAG_FEATURES = FeatureSet(lags=(7,), means=())
_LASSO_SUMMARY_SCHEMA = (
    "n_train bigint, n_val bigint, alpha double, n_nonzero int, val_mae double"
)


def train_lasso(
    spark: SparkSession,
    source: str,
    output: str,
    pooled: bool = False,
    features: FeatureSet = FeatureSet(),
) -> JobResult:
    """Fit a cross-validated Lasso on the train split and evaluate it on the val split.

    Writes the model to ``<output>/weights`` and each val file's actual and predicted sales by date to
    ``<output>/val_forecasts``. With ``pooled``, the fit and the validation MAE use lags that cross file boundaries.
    """
    dataset_df = read_split_rows(spark, source)
    split_sizes = measure_splits(dataset_df)
    require_splits(split_sizes, [TRAIN, VAL])
    fit = lasso.cross_validate(filter_splits(dataset_df, TRAIN), pooled, features).best
    model = _save_model(spark, fit.model(features), output)
    weights = fit.nonzero(features)
    val_df = filter_splits(dataset_df, VAL)

    predictions_df = model.score(add_features(val_df, features)).select(
        "file_name", "ds", "y", "yhat"
    )
    predictions_df = tables.write_table(predictions_df, f"{output}/val_forecasts")
    val_mae = (
        errors_by(
            (
                model.score(add_pooled_features(val_df, features))
                if pooled
                else predictions_df
            ),
            [],
        )
        .first()
        .mae
    )
    summary = {
        "n_train": split_sizes[TRAIN]["rows"],
        "n_val": split_sizes[VAL]["rows"],
        "alpha": fit.alpha,
        "n_nonzero": len(weights),
        "val_mae": val_mae,
    }
    summary_df = create_local_dataframe(spark, [summary], _LASSO_SUMMARY_SCHEMA)
    return finish(
        "train lasso",
        summary_df,
        splits=split_sizes,
        alpha=fit.alpha,
        weights=weights,
        val_mae=val_mae,
    )


def lasso_from_sales(
    spark: SparkSession,
    source: str,
    output: str,
    fragment_rule: FragmentRule = FragmentRule(),
    split_rule: SplitRule = SplitRule(),
    csv: SalesCsv = SalesCsv(),
    features: FeatureSet = FeatureSet(),
) -> JobResult:
    """Train a Lasso from raw sales, and compare its error per fragment with a seasonal naive (lag 7) baseline."""
    split_sizes = build_split_dataset(
        spark, source, output, fragment_rule, split_rule, csv
    ).report["splits"]
    require_splits(split_sizes, [TRAIN, VAL])
    dataset_df = read_split_rows(spark, f"{output}/splits")
    fit = lasso.cross_validate(filter_splits(dataset_df, TRAIN), features=features).best
    model = _save_model(spark, fit.model(features), output)
    weights = fit.nonzero(features)

    residual = F.col("y") - F.col("yhat")
    by_fragment = model.score(
        add_features(dataset_df, FeatureSet.union([features, _WEEKLY_LAG_FEATURES]))
    ).groupBy(*FILE_KEYS, *SERIES_KEYS)
    scores_df = by_fragment.agg(
        F.min("ds").alias("start_ds"),
        F.count("*").alias("n_days"),
        F.avg(F.abs(residual)).alias("mae"),
        F.avg(residual * residual).alias("mse"),
        F.avg(F.abs(F.col("y") - F.col("lag_7"))).alias("naive_mae"),
    )
    scores_df = tables.write_table(scores_df, f"{output}/scores")
    val_mae = (
        filter_splits(scores_df, VAL)
        .selectExpr("sum(mae * n_days) / sum(n_days)")
        .first()[0]
    )
    return finish(
        "lasso from sales",
        scores_df,
        splits=split_sizes,
        alpha=fit.alpha,
        weights=weights,
        val_mae=val_mae,
    )


def fit_pooled_curve(
    train_df: DataFrame, changepoint_prior: float = CHANGEPOINT_PRIOR
) -> DataFrame:
    """Fit one additive curve to all training rows, and return its fitted value and three components per date."""
    if not train_df.agg(F.min("ds") < F.max("ds")).first()[0]:
        raise NotEnoughDataError(
            "The additive model needs train rows on at least two dates"
        )
    fitted_df = additive.fitted_days(
        additive.pooled_histories(train_df), changepoint_prior
    )
    return fitted_df.select("ds", "n_rows", "yhat", "trend", *SEASONS)


def train_additive(
    spark: SparkSession,
    source: str,
    output: str,
    backtest: Backtest = Backtest(),
    changepoint_prior: float = CHANGEPOINT_PRIOR,
) -> JobResult:
    """Fit one additive curve to the whole train split, backtest it, and report its error by horizon.

    Writes ``<output>/curve``, ``<output>/backtest`` (the held-out rows) and ``<output>/metrics``.
    """
    train_df = filter_splits(read_split_rows(spark, source), TRAIN)
    split_sizes = measure_splits(train_df)
    require_splits(split_sizes, [TRAIN])
    tables.write_table(fit_pooled_curve(train_df, changepoint_prior), f"{output}/curve")
    backtest_df = additive.backtest_pooled(train_df, backtest, changepoint_prior)
    backtest_df = tables.write_table(
        backtest_df.select(*FILE_KEYS, "cutoff", "horizon", "ds", "y", "yhat"),
        f"{output}/backtest",
    )
    metrics_df = tables.write_table(
        horizon_metrics(backtest_df, ["split"]).drop("split"), f"{output}/metrics"
    )
    return finish(
        "train additive",
        metrics_df,
        splits=split_sizes,
        backtest_rows=backtest_df.count(),
    )


def forecast_additive(
    spark: SparkSession, source: str, output: str, horizon: int = 90, tune: bool = False
) -> JobResult:
    """Fit an additive model to each series of a daily table, and write its forecast and three components.

    With ``tune``, each series that is long enough to backtest uses its best-performing changepoint prior.
    """
    histories_df = additive.forecastable(
        additive.series_histories(read_daily(spark, source))
    )
    prior = F.lit(CHANGEPOINT_PRIOR)
    if tune:
        search_df = additive.search_priors(
            histories_df, ObservedDaysBacktest(horizon=horizon)
        )
        best_priors_df = tables.write_table(search_df, f"{output}/priors").select(
            *SERIES_KEYS, "best_prior_scale"
        )
        histories_df = histories_df.join(best_priors_df, list(SERIES_KEYS), "left")
        prior = F.coalesce("best_prior_scale", prior)
    forecasts_df = additive.forecast(
        histories_df.withColumn("prior_scale", prior), horizon, F.col("prior_scale")
    )
    forecasts_df = forecasts_df.select(
        *SERIES_KEYS, "prior_scale", "horizon", "ds", "yhat", "trend", *SEASONS
    )
    stored_df = tables.write_table(forecasts_df, f"{output}/forecasts")
    return finish("forecast additive", stored_df, series=stored_df.count() // horizon)


def _save_model(
    spark: SparkSession, model: linear.LinearModel, output: str
) -> linear.LinearModel:
    tables.write_table(
        tensors_to_dataframe(spark, linear.MODEL_NAME, model.tensors()),
        f"{output}/weights",
    )
    return model
