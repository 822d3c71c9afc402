"""Model input queries: ordering, features, scaling, sliding windows, cross-validation folds and batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS, TRAIN
from tillcast.models import additive
from tillcast.models.lstm import LSTM
from tillcast.models.transformer import TRANSFORMER
from tillcast.operators import backtest, ordering, scaling, splits
from tillcast.operators.features import FeatureSet, add_features, add_pooled_features
from tillcast.operators.windows import file_windows, pooled_windows
from tillcast.sources.tables import read_standard_table

_POOLED_COLUMNS = ("split", "pos", "file_name", "ds")


def _read_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_standard_table(spark, data_dir, "split_rows").select(
        *FILE_KEYS, "ds", "y"
    )


def pooled_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the files in each split into one date-ordered sequence with a row index."""
    return ordering.pooled_order(_read_split_rows(spark, data_dir)).select(
        *_POOLED_COLUMNS, "y"
    )


def feature_matrix_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag, rolling-mean and weekday features per file to avoid leakage between series."""
    return add_features(_read_split_rows(spark, data_dir))


def feature_matrix_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled Lasso's lag, rolling-mean and weekday features over each split's pooled sequence."""
    return add_pooled_features(_read_split_rows(spark, data_dir)).select(
        *_POOLED_COLUMNS, "y", *FeatureSet().names
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the 11 features in every split using training statistics only."""
    features_df = add_features(_read_split_rows(spark, data_dir))
    return scaling.standardize(features_df, FeatureSet().names).select(
        *FILE_KEYS, "ds", "y", "z"
    )


def _scale_with_stats(
    df: DataFrame, method: scaling.ScalingMethod, offset_col: str, scale_col: str
) -> DataFrame:
    scaler = scaling.fit_scaler(df, method)
    stat_cols = {offset_col: F.lit(scaler.offset), scale_col: F.lit(scaler.scale)}
    return scaler.transform(df).withColumns(
        {"y_restored": scaler.invert(F.col("y_scaled"))} | stat_cols
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale sales in all splits by the training minimum and range, including both for the inverse transform."""
    return _scale_with_stats(
        _read_split_rows(spark, data_dir), scaling.min_max, "train_min", "train_range"
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize sales in all splits by the training mean and stddev, including both for the inverse transform."""
    return _scale_with_stats(
        _read_split_rows(spark, data_dir), scaling.standard, "train_mean", "train_std"
    )


def one_step_windows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unscaled 50-day sliding windows per file, with the next day as the target."""
    windows_df = file_windows(
        _read_split_rows(spark, data_dir), LSTM.lookback, LSTM.horizon
    )
    return windows_df.selectExpr(*FILE_KEYS, "ds", "x", "target[0] AS target")


def one_step_windows_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pooled LSTM input: min-max scaled 50-step windows across files, with the next value as the target."""
    splits_df = _read_split_rows(spark, data_dir)
    scaled_df = scaling.fit_scaler(splits_df, LSTM.scaling).transform(splits_df)
    windows_df = pooled_windows(
        scaled_df, LSTM.lookback, LSTM.horizon, value="y_scaled"
    )
    return windows_df.selectExpr(*_POOLED_COLUMNS, "x", "target[0] AS target")


def multi_horizon_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Transformer input: standardized per-file windows with a 28-day lookback and a 7-day horizon."""
    splits_df = _read_split_rows(spark, data_dir)
    scaled_df = scaling.fit_scaler(splits_df, TRANSFORMER.scaling).transform(splits_df)
    return file_windows(
        scaled_df, TRANSFORMER.lookback, TRANSFORMER.horizon, value="y_scaled"
    ).drop("y")


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the Transformer's training windows for each epoch and assign them to batches of 32."""
    train_df = splits.filter_splits(_read_split_rows(spark, data_dir), TRAIN)
    windows_df = splits.window_anchors(
        train_df, TRANSFORMER.lookback, TRANSFORMER.horizon
    )
    return splits.assign_batches(windows_df, ["file_name", "ds"], TRANSFORMER.epochs)


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window cross-validation folds from the pooled train split."""
    return splits.expanding_folds(
        splits.filter_splits(_read_split_rows(spark, data_dir), TRAIN)
    )


def backtest_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each stored series' backtest: 365 initial training days, a cutoff every 90 days and a 90-day horizon."""
    return backtest.plan_backtest(read_standard_table(spark, data_dir, "daily_history"))


def additive_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive model's trend and seasonality terms for each eligible series and day."""
    return additive.design_terms(read_standard_table(spark, data_dir, "daily_history"))
