"""Training, forecasting and backtesting queries for the linear and additive models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS, SERIES_KEYS, TRAIN, VAL
from tillcast.models import additive, lasso
from tillcast.models.linear import LinearModel
from tillcast.operators.backtest import ObservedDaysBacktest
from tillcast.operators.daily import filter_eligible_series
from tillcast.operators.evaluation import errors_by
from tillcast.operators.features import FeatureSet, add_features
from tillcast.operators.splits import filter_splits
from tillcast.plans import regression, selection
from tillcast.session import create_local_dataframe
from tillcast.sources.filesystem import new_scratch_path
from tillcast.sources.tables import read_standard_table, table_location


def _read_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return filter_splits(read_standard_table(spark, data_dir, "split_rows"), split)


def _read_series_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return additive.series_histories(
        read_standard_table(spark, data_dir, "daily_history")
    )


def lasso_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the pooled Lasso with a cross-validated alpha and return a summary with its validation MAE."""
    source = table_location(data_dir, "split_rows")
    output = new_scratch_path(spark, "lasso")
    return regression.train_lasso(spark, source, output, pooled=True).table


def raw_to_lasso_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Lasso end to end from raw sales and return error metrics per fragment."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "lasso-from-sales")
    metrics_df = regression.lasso_from_sales(spark, source, output).table
    return metrics_df.select(
        *SERIES_KEYS, "start_ds", "n_days", "split", "mae", "mse", "naive_mae"
    )


def lasso_feature_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cross-validated Lasso's validation MAE for short, standard and long lag and rolling-mean sets."""
    source = table_location(data_dir, "split_rows")
    output = new_scratch_path(spark, "feature-search")
    return selection.search_features(spark, source, output).table.drop("weights")


def lasso_retrain_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the linear model on the daily history and promote it if it beats the stored one on the last 90 days."""
    source = table_location(data_dir, "daily_history")
    weights = table_location(data_dir, "model_weights")
    return selection.retrain_lasso(
        spark, source, new_scratch_path(spark, "model-store"), weights
    ).table


def lasso_cv_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled Lasso's held-out MSE for each of 100 alphas and five time-ordered folds."""
    cv_path = lasso.cross_validate(_read_split(spark, data_dir, TRAIN), pooled=True)
    rows = [
        {
            "alpha_no": alpha_idx,
            "fold": fold,
            "alpha": alpha,
            "mse": mse,
            "mean_mse": fold_mses.mean(),
        }
        for alpha_idx, (alpha, fold_mses) in enumerate(zip(cv_path.alphas, cv_path.mse))
        for fold, mse in enumerate(fold_mses)
    ]
    return create_local_dataframe(
        spark, rows, "alpha_no int, fold int, alpha double, mse double, mean_mse double"
    )


def lasso_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of one Lasso fitted on the train split at 1% of the alpha that zeroes them all."""
    fit = lasso.fit(_read_split(spark, data_dir, TRAIN))
    rows = [
        {"feature": feature, "mean": mean, "scale": scale, "coef": coef}
        for feature, mean, scale, coef in zip(
            FeatureSet().names, fit.mean, fit.scale, fit.coef
        )
    ]
    return create_local_dataframe(
        spark, rows, "feature string, mean double, scale double, coef double"
    ).withColumns(
        {
            "selected": F.col("coef") != 0,
            "alpha": F.lit(fit.alpha),
            "intercept": F.lit(fit.intercept),
        }
    )


def lasso_validation_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual sales and the cross-validated pooled Lasso's predictions by validation file and date."""
    splits_df = read_standard_table(spark, data_dir, "split_rows")
    model = lasso.cross_validate(
        filter_splits(splits_df, TRAIN), pooled=True
    ).best.model()
    return model.score(add_features(filter_splits(splits_df, VAL))).select(
        "file_name", "ds", "y", "yhat"
    )


def lasso_by_file_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the MAE per split for a single cross-validated Lasso with lags computed within each file."""
    splits_df = read_standard_table(spark, data_dir, "split_rows")
    fit = lasso.cross_validate(filter_splits(splits_df, TRAIN)).best
    metrics_df = errors_by(fit.model().score(add_features(splits_df)), ["split"])
    return metrics_df.select(
        "split",
        F.col("n_pairs").alias("n_rows"),
        F.lit(fit.alpha).alias("alpha"),
        "mae",
    )


def lasso_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one Lasso per stored series and evaluate it on the latest days against a weekly seasonal naive baseline."""
    return lasso.evaluate_per_series(
        read_standard_table(spark, data_dir, "daily_history")
    )


def lasso_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Lasso's out-of-time error, refitting every 90 days and evaluating on the next 90 days."""
    return lasso.rolling_backtest(read_standard_table(spark, data_dir, "split_rows"))


def linear_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one-step-ahead predictions for every file and day using the stored linear model."""
    model = LinearModel.from_table(
        read_standard_table(spark, data_dir, "model_weights")
    )
    predictions_df = model.score(
        add_features(read_standard_table(spark, data_dir, "split_rows"))
    )
    return predictions_df.select(*FILE_KEYS, "ds", "y", "yhat")


def linear_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast 90 days for each eligible series in the daily history using the stored linear model."""
    model = LinearModel.from_table(
        read_standard_table(spark, data_dir, "model_weights")
    )
    return model.forecast(
        filter_eligible_series(read_standard_table(spark, data_dir, "daily_history")),
        horizon=90,
    )


def additive_train_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and backtest a pooled additive model on the train split and return error metrics by horizon."""
    source = table_location(data_dir, "split_rows")
    output = new_scratch_path(spark, "additive")
    return regression.train_additive(spark, source, output).table.withColumnRenamed(
        "n_pairs", "n_rows"
    )


def additive_fit_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a pooled additive model on the train split and return its trend, yearly and weekly components."""
    return regression.fit_pooled_curve(_read_split(spark, data_dir, TRAIN))


def additive_backtest_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each held-out train row with its forecast from the pooled additive model, refitted at each cutoff."""
    backtest_df = additive.backtest_pooled(_read_split(spark, data_dir, TRAIN))
    return backtest_df.select("cutoff", "file_name", "ds", "y", "yhat")


def additive_forecast_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one additive model per stored series spanning at least a year and forecast the next 90 days."""
    forecast_df = additive.forecast(
        additive.forecastable(_read_series_histories(spark, data_dir))
    )
    return forecast_df.select(*SERIES_KEYS, "horizon", "ds", "yhat")


def additive_backtest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one additive model per stored series at rolling cutoffs and return the held-out forecasts."""
    backtest_df = additive.backtest_days(
        _read_series_histories(spark, data_dir), ObservedDaysBacktest()
    )
    return backtest_df.select(*SERIES_KEYS, "cutoff", "ds", "y", "yhat")


def additive_prior_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the changepoint prior scale with the lowest backtest MAE for each stored series."""
    return additive.search_priors(
        _read_series_histories(spark, data_dir), ObservedDaysBacktest()
    )


def additive_tuned_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days per stored series using its best prior scale, with trend, yearly and weekly components."""
    source = table_location(data_dir, "daily_history")
    output = new_scratch_path(spark, "additive-tuned")
    return regression.forecast_additive(spark, source, output, tune=True).table
