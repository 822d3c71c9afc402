"""Queries for tables maintained incrementally by nightly batch jobs or streaming jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEYS
from tillcast.functions.calendar import is_late
from tillcast.plans import incremental
from tillcast.plans.feature_table import FeatureTable
from tillcast.sources.filesystem import new_scratch_path
from tillcast.sources.stored_table import Load
from tillcast.sources.tables import read_standard_table, table_location
from tillcast.streaming import jobs


def merge_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw sales into the daily history in two incremental loads and return the resulting table."""
    source = table_location(data_dir, "till_lines")
    history = table_location(data_dir, "daily_history")
    return incremental.merge_daily_sales(
        spark, source, new_scratch_path(spark, "daily"), history, n_loads=2
    ).table


def refresh_fragments(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Build the fragment catalog from sales loaded before ``since``, then apply the rest and return the changes."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "catalog")
    incremental.refresh_fragments(spark, source, output, until=since)
    return incremental.refresh_fragments(spark, source, output).table


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature table from on-time sales and return the rows inserted or updated by late-arriving sales."""
    sales_df = read_standard_table(spark, data_dir, "till_lines")
    late = is_late(F.col("sold_at"), F.col("loaded_at"))
    feature_table = FeatureTable(spark, new_scratch_path(spark, "features"))
    feature_table.apply(sales_df.filter(~late), Load("on time"))
    return feature_table.apply(sales_df.filter(late), Load("late"))


def upsert_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forecasts in two incremental loads and return the latest prediction per model, series and day."""
    source = table_location(data_dir, "issued_forecasts")
    output = new_scratch_path(spark, "current-forecasts")
    current_df = incremental.upsert_forecasts(spark, source, output, n_loads=2).table
    return current_df.select(
        "model_name", *SERIES_KEYS, "ds", "forecast_id", "cutoff", "yhat"
    )


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the exports into a typed table, quarantine invalid records, and return record counts per file."""
    return jobs.ingest_exports(
        spark,
        table_location(data_dir, "export_lines"),
        new_scratch_path(spark, "ingest"),
    ).table


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw sales stream into daily totals with counts of late-arriving rows."""
    return jobs.track_daily_sales(
        spark, table_location(data_dir, "till_lines"), new_scratch_path(spark, "daily")
    ).table


def stream_series_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track which series in the raw sales stream exceed 100 days of data and when each became eligible."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "eligible")
    return jobs.track_eligibility(spark, source, output).table


def stream_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fragment catalog from the raw sales stream."""
    return jobs.track_fragments(
        spark,
        table_location(data_dir, "till_lines"),
        new_scratch_path(spark, "catalog"),
    ).table


def stream_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a next-day forecast per series from the raw sales stream using the stored linear model."""
    source = table_location(data_dir, "till_lines")
    weights = table_location(data_dir, "model_weights")
    return jobs.track_next_day_forecasts(
        spark, source, new_scratch_path(spark, "next-day"), weights
    ).table


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly error metrics per model from the forecast and actual sales streams."""
    source = table_location(data_dir, "issued_forecasts")
    actuals = table_location(data_dir, "daily_history")
    return jobs.track_forecast_errors(
        spark, source, new_scratch_path(spark, "errors"), actuals
    ).table
