"""Queries for fragment files and the train, val and test splits."""

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import SERIES_KEYS
from tillcast.operators import audits, profiles
from tillcast.plans import preparation, splitting
from tillcast.sources import fragment_files
from tillcast.sources.filesystem import new_scratch_path
from tillcast.sources.tables import read_standard_table, table_location


def split_fragment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split unassigned fragment files 50/40/10 into train, val and test folders and return the assignments."""
    source = table_location(data_dir, "fragment_files")
    output = new_scratch_path(spark, "split-files")
    return splitting.split_fragment_files(spark, source, output).table.select(
        "file_name", "split", "n_bytes"
    )


def extend_split_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new fragment files to splits, preserving existing assignments, and return every file's split."""
    source = table_location(data_dir, "fragment_files")
    output = new_scratch_path(spark, "split-assignment")
    return splitting.extend_split_assignment(spark, source, output).table


def read_split_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the train, val and test folders into one typed DataFrame."""
    return splitting.read_split_folders(
        spark, table_location(data_dir, "fragment_files")
    ).table


def validate_fragment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fragment file contains one series with at least 100 consecutive days, in date order."""
    files_df = fragment_files.read_fragment_files(
        spark, table_location(data_dir, "fragment_files")
    )
    return fragment_files.validate_files(files_df)


def raw_to_split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a train, val and test dataset from the raw sales and return its fragment catalog."""
    source = table_location(data_dir, "till_lines")
    output = new_scratch_path(spark, "split-dataset")
    catalog_df = splitting.build_split_dataset(spark, source, output).table
    return catalog_df.select(
        *SERIES_KEYS, "start_ds", "end_ds", "n_days", "total_sales", "split"
    )


def raw_to_split_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export raw sales as fragment CSVs, split them into train, val and test folders, and read all rows back."""
    output = new_scratch_path(spark, "split-folders")
    preparation.export_fragment_files(
        spark, table_location(data_dir, "till_lines"), output
    )
    splitting.split_fragment_files(spark, f"{output}/files", f"{output}/splits")
    return splitting.read_split_folders(spark, f"{output}/splits").table


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, series, rows and per-model input windows in each split."""
    return audits.split_counts(read_standard_table(spark, data_dir, "split_rows"))


def split_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each val and test file's overlap with the train split to detect leakage that makes scores optimistic."""
    return audits.overlap_audit(read_standard_table(spark, data_dir, "split_rows"))


def approx_daily_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily sales quantiles by split and family to check for distribution shift from the train split."""
    splits_df = read_standard_table(spark, data_dir, "split_rows")
    quantiles_df = profiles.quantiles(
        splits_df, ["split", "family"], "y", percents=(1, 25, 50, 75, 99)
    )
    return quantiles_df.selectExpr(
        "split",
        "family",
        "pct",
        "n",
        "low AS y_min",
        "high AS y_max",
        "quantile AS y_quantile",
    )
