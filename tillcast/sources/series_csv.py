"""Read and write daily series as CSV with a header, the format used to export preparation stages to other tools."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import MONEY_TYPE, SERIES_KEYS
from tillcast.sources import filesystem, tables
from tillcast.sources.versions import current_path, new_version

# Header name and type of every column that a stage or fragment file can contain.
CSV_COLUMNS = {
    "family": ("Familia", "string"),
    "branch": ("Sucursal", "string"),
    "ds": ("ds", "date"),
    "y": ("y", MONEY_TYPE),
    "fragment_id": ("fragment_id", "bigint"),
}
DAILY_COLUMNS = (*SERIES_KEYS, "ds", "y")
FRAGMENT_COLUMNS = (*DAILY_COLUMNS, "fragment_id")

# Spark's defaults trim whitespace, escape with backslashes and normalize line endings, all of which alter keys.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keys may contain newlines, so files are not splittable. This limit keeps each file small enough for one task.
_ROWS_PER_FILE = 2_000_000


def write_series_csv(
    df: DataFrame, location: str, columns: Sequence[str] = DAILY_COLUMNS
) -> None:
    """Write ``columns`` of ``df`` as CSV to a new version of ``location``."""
    validated_df = df.withColumns({key: _reject_nul_chars(key) for key in SERIES_KEYS})
    output_df = validated_df.select(
        *(F.col(c).cast(CSV_COLUMNS[c][1]).alias(CSV_COLUMNS[c][0]) for c in columns)
    )
    with new_version(df.sparkSession, location) as version:
        output_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
            version.folder
        )


def _reject_nul_chars(key: str) -> Column:
    """Fail if the key contains a NUL character. Spark's CSV format drops it, which could merge two series."""
    error = F.raise_error(
        F.lit(f"A {key} holds a NUL character, which CSV cannot store")
    )
    return F.when(F.col(key).contains("\0"), error).otherwise(F.col(key))


def read_series_csv(
    spark: SparkSession, location: str, columns: Sequence[str] = DAILY_COLUMNS
) -> DataFrame:
    """Read series CSV files with an explicit schema, so that a key like ``007`` stays a string."""
    schema = ", ".join(" ".join(CSV_COLUMNS[name]) for name in columns)
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    df = reader.csv(filesystem.literal(current_path(spark, location))).toDF(*columns)
    # Stored keys are never null, so a null here was written as an empty string.
    return df.fillna("", subset=list(SERIES_KEYS))


def read_daily(spark: SparkSession, location: str) -> DataFrame:
    """Read a daily table from Parquet or from the CSV output of a preparation stage."""
    if tables.is_parquet_table(spark, location):
        return tables.read_table(spark, location, tables.DAILY)
    return read_series_csv(spark, location)
