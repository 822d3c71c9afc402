"""Data preparation queries for raw sales, daily series and fragments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import MONEY_TYPE, SERIES_KEYS
from tillcast.operators import audits, daily, fragments, profiles
from tillcast.plans import preparation
from tillcast.sources.exports import SalesCsv
from tillcast.sources.filesystem import new_scratch_path
from tillcast.sources.tables import read_standard_table, table_location


def export_shape_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each sales export's row count, column names and first five rows."""
    return preparation.preview_exports(
        spark, table_location(data_dir, "export_lines")
    ).table


def load_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export record with its parse status and typed values, so none is dropped silently."""
    source = table_location(data_dir, "export_lines")
    output = new_scratch_path(spark, "export-lines")
    parsed_df = preparation.load_exports(
        spark, source, output, amount_type="double"
    ).table
    return parsed_df.select(
        "file_name", "line_no", "status", *SERIES_KEYS, "ds", "amount"
    )


def prepare_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily totals from the exports for each (family, branch) with more than 100 days of data."""
    source = table_location(data_dir, "export_lines")
    output = new_scratch_path(spark, "daily-series")
    return preparation.prepare_daily_series(spark, source, output).table


def prepare_daily_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily totals for eligible series in the fragment CSVs, resolving columns by header name."""
    source = table_location(data_dir, "fragment_files")
    output = new_scratch_path(spark, "daily-series")
    csv_format = SalesCsv(date_header="ds", amount_header="y")
    return preparation.prepare_daily_series(spark, source, output, csv=csv_format).table


def prepare_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily totals of raw sales for runs of consecutive days that are long enough to model."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "fragments")
    return preparation.prepare_fragments(spark, source, output).table


def export_fragment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV file per fragment of the raw sales and return the file manifest."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "fragment-files")
    manifest_df = preparation.export_fragment_files(spark, source, output).table
    return manifest_df.select(
        *SERIES_KEYS,
        "fragment_no",
        "file_name",
        "start_ds",
        "end_ds",
        "n_days",
        "total_sales",
        "name_shared"
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net sales and line item counts by family, branch and day, regardless of series length."""
    totals_df = daily.daily_totals(read_standard_table(spark, data_dir, "till_lines"))
    return totals_df.withColumn("y", F.col("y").cast(MONEY_TYPE))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with sales in each series and flag the series eligible for modeling."""
    return daily.series_coverage(
        daily.to_dated_sales(read_standard_table(spark, data_dir, "till_lines"))
    )


def day_gaps_and_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each daily history row with its series position, preceding date gap and consecutive-day run."""
    return fragments.label_runs(
        read_standard_table(spark, data_dir, "daily_history")
    ).drop("y")


def fragment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the consecutive-day runs in the daily history that are long enough to model, with their total sales."""
    return fragments.fragment_catalog(
        read_standard_table(spark, data_dir, "daily_history")
    )


def fragments_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fragment catalog from daily history and raw sales combined, so fragments can span the POS migration."""
    recent_df = daily.daily_totals(read_standard_table(spark, data_dir, "till_lines"))
    return fragments.fragment_catalog(
        daily.combine_daily(
            read_standard_table(spark, data_dir, "daily_history"), recent_df
        )
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row, series and run counts and total sales after each preparation stage."""
    return audits.stage_counts(read_standard_table(spark, data_dir, "till_lines"))


def fragment_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much training data each combination of maximum gap and minimum length retains."""
    return audits.sweep_thresholds(
        daily.to_dated_sales(read_standard_table(spark, data_dir, "till_lines"))
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in the daily history, distinguishing branch closures from days when one family had no sales."""
    return audits.gap_report(read_standard_table(spark, data_dir, "daily_history"))


def approx_stage_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the series count and daily row count for each month of raw sales."""
    return profiles.estimate_stage_sizes(
        daily.to_dated_sales(read_standard_table(spark, data_dir, "till_lines"))
    )


def approx_heavy_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: series that account for at least 0.2% of the raw sales rows."""
    return profiles.find_heavy_series(
        daily.to_dated_sales(read_standard_table(spark, data_dir, "till_lines"))
    )
