"""Read, validate and write one small CSV file per fragment, represented as a ``(folder, file_name, body)`` table."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FRAGMENT_KEYS, MONEY_TYPE, SERIES_KEYS
from tillcast.functions import csv_text
from tillcast.functions.naming import is_csv_name
from tillcast.operators.fragments import (
    FragmentRule,
    add_fragment_file_names,
    renumber_fragments,
    run_summary_aggs,
)
from tillcast.session import ensure_parallelism, task_count
from tillcast.sources import csv_folders, filesystem, tables, task_files
from tillcast.sources.series_csv import CSV_COLUMNS, DAILY_COLUMNS

# Fragment file schema: maps each column to a parser that returns null for empty or invalid text.
_CONVERSIONS = {
    "family": lambda text: F.when(text != "", text),
    "branch": lambda text: F.when(text != "", text),
    "ds": csv_text.strict_date,
    "y": csv_text.finite_number,
}


def read_fragment_files(
    spark: SparkSession, location: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files from a folder tree or from a Parquet table of files.

    If ``folders`` is given, only files directly in those folders are read. ``folder`` is empty at the top level.
    """
    if tables.is_parquet_table(spark, location):
        files_df = tables.read_table(spark, location, tables.FRAGMENT_FILES).filter(
            is_csv_name(F.col("file_name"))
        )
        return (
            files_df
            if folders is None
            else files_df.filter(F.col("folder").isin(*folders))
        )
    return csv_folders.with_file_contents(
        csv_folders.list_files(spark, location, folders)
    ).select(*tables.FRAGMENT_FILES)


def _with_lines(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with its data ``lines`` and the header index of each known column (``places``)."""
    header = csv_text.split_fields(csv_text.strip_bom(F.col("lines")[0]))
    indices = [
        (F.array_position("header", CSV_COLUMNS[c][0]) - 1).cast("int").alias(c)
        for c in _CONVERSIONS
    ]
    data_lines = F.array_remove(F.slice("lines", 2, F.size("lines")), "")
    with_header_df = files_df.withColumn(
        "lines", csv_text.split_lines(F.col("body"))
    ).withColumn("header", header)
    return with_header_df.select(
        "folder",
        "file_name",
        F.struct(*indices).alias("places"),
        data_lines.alias("lines"),
    )


def _parse_fields(fields: Column) -> list[Column]:
    return [
        convert(F.get(fields, F.col("places")[name])).alias(name)
        for name, convert in _CONVERSIONS.items()
    ]


def _is_complete(record: Column) -> Column:
    return (
        record.family.isNotNull()
        & record.branch.isNotNull()
        & record.ds.isNotNull()
        & record.y.isNotNull()
    )


def folder_sizes(files_df: DataFrame) -> DataFrame:
    """Count the files and data lines in each folder."""
    by_folder = _with_lines(files_df).groupBy("folder")
    return by_folder.agg(
        F.count("*").alias("n_files"), F.sum(F.size("lines")).alias("n_rows")
    )


def parse_split_files(files_df: DataFrame) -> DataFrame:
    """Parse each data line into a row, with its folder as ``split``. Columns are resolved from each file's header."""
    lines_df = _with_lines(ensure_parallelism(files_df)).withColumn(
        "line", F.explode("lines")
    )
    fields_df = lines_df.withColumn("fields", csv_text.split_fields(F.col("line")))
    return fields_df.select(
        F.col("folder").alias("split"), "file_name", *_parse_fields(F.col("fields"))
    )


def validate_files(
    files_df: DataFrame, min_len: int = FragmentRule.min_len
) -> DataFrame:
    """Check that each file contains a single series with at least ``min_len`` consecutive days, sorted by date.

    Each file is a single row, so validation needs no shuffle of individual lines.
    """
    records = F.transform(
        F.transform("lines", csv_text.split_fields),
        lambda fields: F.struct(*_parse_fields(fields)),
    )
    valid_records = F.filter(records, _is_complete)
    # A newline is a safe key delimiter because it cannot occur within a line.
    series_keys = F.transform("good", lambda r: F.concat_ws("\n", r.family, r.branch))
    dates = F.col("good.ds")
    parsed_df = (
        _with_lines(ensure_parallelism(files_df))
        .select(
            "folder",
            "file_name",
            F.size("lines").alias("n_rows"),
            valid_records.alias("good"),
        )
        .withColumn("n_days", F.size(F.array_distinct(dates)))
    )
    counts = {
        "n_rows": F.col("n_rows"),
        "n_bad": F.col("n_rows") - F.size("good"),
        "n_series": F.size(F.array_distinct(series_keys)),
        "n_repeated": F.size("good") - F.col("n_days"),
        "n_missing": F.coalesce(
            F.datediff(F.array_max(dates), F.array_min(dates)) + 1 - F.col("n_days"),
            F.lit(0),
        ),
    }
    report_df = parsed_df.select(
        "folder",
        "file_name",
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (dates == F.sort_array(dates)).alias("in_order"),
    )
    passes_checks = F.expr(
        "n_series = 1 AND in_order AND n_bad + n_repeated + n_missing = 0"
    )
    return report_df.withColumn(
        "is_valid", (F.col("n_rows") >= min_len) & passes_checks
    )


def render_fragment_files(fragments_df: DataFrame) -> DataFrame:
    """Return one row per fragment with its summary, file names and date-sorted CSV text as ``body``.

    File names are derived from the keys alone, so the daily rows are shuffled only once, across all tasks.
    """
    header = ",".join(CSV_COLUMNS[name][0] for name in DAILY_COLUMNS)
    days = F.sort_array(
        F.collect_list(F.struct("ds", F.col("y").cast(MONEY_TYPE).alias("y")))
    )
    names_df = add_fragment_file_names(
        renumber_fragments(fragments_df.select(*FRAGMENT_KEYS).distinct())
    )
    by_fragment = fragments_df.repartition(
        task_count(fragments_df.sparkSession), *FRAGMENT_KEYS
    ).groupBy(*FRAGMENT_KEYS)
    catalog_df = by_fragment.agg(*run_summary_aggs(), days.alias("days")).join(
        names_df, list(FRAGMENT_KEYS), "left"
    )
    # Every data line starts with the same keys, so the prefix doubles as the array_join delimiter.
    line_prefix = F.concat(
        F.lit("\n"),
        F.concat_ws(",", *(csv_text.quote(F.col(key)) for key in SERIES_KEYS)),
        F.lit(","),
    )
    line_suffixes = F.transform(
        "days",
        lambda day: F.concat_ws(",", day.ds.cast("string"), day.y.cast("string")),
    )
    body = F.concat(
        F.call_function(
            "array_join", F.array_prepend(line_suffixes, header), line_prefix
        ),
        F.lit("\n"),
    )
    return catalog_df.withColumn("body", body).drop("days")


def write_files(files_df: DataFrame, root: str, path: Column) -> DataFrame:
    """Write each ``body``, byte for byte, to ``path`` under ``root`` and return the file index.

    Spark's writers choose their own file names, so tasks write these files directly. Writes are atomic and
    idempotent across task retries. The index, which replaces ``body`` with its size ``n_bytes``, is stored
    at ``<root>/_index/files``.
    """
    spark = files_df.sparkSession
    uri = task_files.shared_uri(spark, root)
    index_columns = [name for name in files_df.columns if name != "body"]
    schema = files_df.select(
        *index_columns, F.lit(0).cast("long").alias("n_bytes")
    ).schema

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = task_files.resolve_filesystem(uri)
        for batch in batches:
            paths, bodies = batch["path"].to_pylist(), batch["body"].to_pylist()
            sizes = [
                task_files.write_whole(fs, f"{base_path}/{name}", body)
                for name, body in zip(paths, bodies)
            ]
            yield batch.select(index_columns).append_column(
                "n_bytes", pa.array(sizes, pa.int64())
            )

    output_df = files_df.withColumns(
        {"path": path, "body": F.col("body").cast("binary")}
    )
    filesystem.make_folder(spark, root)
    output_df.mapInArrow(write_partition, schema).write.parquet(f"{root}/_index/files")
    return spark.read.schema(schema).parquet(filesystem.literal(f"{root}/_index/files"))
