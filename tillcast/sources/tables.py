"""Parquet table I/O and the input schemas that jobs validate before processing starts."""

from collections.abc import Mapping
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.sources import filesystem
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.versions import current_version, new_version

_TELLING_FILES = 16

_KINDS = {
    "text": StringType,
    "date": DateType,
    "date or timestamp": (DateType, TimestampType, TimestampNTZType),
    "integer": IntegralType,
    "number": NumericType,
    "array": ArrayType,
}

SALES = {
    "family": "text",
    "branch": "text",
    "sold_at": "date or timestamp",
    "amount": "number",
}
ARRIVING_SALES = {**SALES, "loaded_at": "date or timestamp"}
DAILY = {"family": "text", "branch": "text", "ds": "date", "y": "number"}
SPLIT_ROWS = {"split": "text", "file_name": "text", **DAILY}
EXPORT_LINES = {"file_name": "text", "line_no": "integer", "line": "text"}
FRAGMENT_FILES = {"folder": "text", "file_name": "text", "body": "text"}
ISSUED_FORECASTS = {
    "forecast_id": "integer",
    "model_name": "text",
    "family": "text",
    "branch": "text",
    "cutoff": "date",
    "yhat": "array",
    "issued_at": "date or timestamp",
}
MODEL_WEIGHTS = {
    "model_name": "text",
    "tensor": "text",
    "row_no": "integer",
    "col_no": "integer",
    "weight": "number",
}

STANDARD_TABLES = {
    "till_lines": ARRIVING_SALES,
    "export_lines": EXPORT_LINES,
    "daily_history": DAILY,
    "fragment_files": FRAGMENT_FILES,
    "split_rows": SPLIT_ROWS,
    "issued_forecasts": ISSUED_FORECASTS,
    "model_weights": MODEL_WEIGHTS,
}


def validate_and_select(
    rows: DataFrame, layout: Mapping[str, str], source: str
) -> DataFrame:
    """Select the columns in ``layout``, or raise an error listing all missing columns and type mismatches."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    errors = []
    for name, expected_type in layout.items():
        if name not in actual_types:
            errors.append(f"column {name} is missing")
        elif not isinstance(actual_types[name], _KINDS[expected_type]):
            errors.append(
                f"column {name} is {actual_types[name].simpleString()}, expected {expected_type}"
            )
    if errors:
        raise InvalidInputError(f"{source}: {'; '.join(errors)}")
    return rows.select(*layout)


def is_parquet_table(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a Parquet table, partitioned or not, rather than text files."""
    version = current_version(spark, location)
    if "schema" in version.record or version.folder.rstrip("/").endswith(".parquet"):
        return True
    return _detect_file_format(spark, version.folder) == "parquet"


def _detect_file_format(spark: SparkSession, path: str) -> str | None:
    """Return ``csv`` if a CSV file is found, else ``parquet`` or None. Checks only the first files of a large table."""
    n_parquet = 0
    for name in filesystem.iter_entry_names(spark, path):
        if name.lower().endswith(".csv"):
            return "csv"
        n_parquet += name.endswith(".parquet") or "=" in name
        if n_parquet == _TELLING_FILES:
            break
    return "parquet" if n_parquet else None


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a folder containing one."""
    return _detect_file_format(spark, path) == "csv"


def read_table(
    spark: SparkSession, location: str, layout: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a Parquet file, a Parquet folder or the output of an earlier job."""
    version = current_version(spark, location)
    if "partitions" in version.record:
        df = StoredTable(spark, location).read()
    elif "schema" in version.record:
        schema = StructType.fromJson(version.record["schema"])
        df = (
            spark.read.schema(schema)
            .parquet(filesystem.literal(version.folder))
            .select(*schema.names)
        )
    else:
        df = _read_plain_parquet(spark, version.folder)
    return validate_and_select(df, layout, location) if layout else df


def _read_plain_parquet(spark: SparkSession, path: str) -> DataFrame:
    if contains_csv(spark, path):
        raise InvalidInputError(f"{path} holds CSV, but this job reads Parquet")
    try:
        return spark.read.parquet(filesystem.literal(path))
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise MissingInputError(f"No Parquet file in {path}") from error
        raise


def table_location(data_dir: str, name: str) -> str:
    """Return the path of the standard table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_standard_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``STANDARD_TABLES`` from ``data_dir`` and validate its schema."""
    return read_table(spark, table_location(data_dir, name), STANDARD_TABLES[name])


def write_table(
    rows: DataFrame, location: str, partition_by: str | None = None, **record: Any
) -> DataFrame:
    """Write ``rows`` as a new version at ``location`` and read it back."""
    spark = rows.sparkSession
    with new_version(
        spark, location, schema=rows.schema.jsonValue(), **record
    ) as version:
        rows.write.parquet(version.folder, partitionBy=partition_by)
    return read_table(spark, location)
