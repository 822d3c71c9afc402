"""Streaming jobs. Each can be stopped at any point and restarted with the same arguments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import MONEY_TYPE, SERIES_KEYS
from tillcast.models.linear import LinearModel
from tillcast.operators.daily import ELIGIBLE_AFTER_DAYS
from tillcast.operators.fragments import FragmentRule
from tillcast.plans import maintained
from tillcast.plans.result import JobResult, finish
from tillcast.session import cached, ensure_parallelism
from tillcast.sources import csv_folders, exports, tables
from tillcast.sources.ledger import CsvInbox
from tillcast.sources.stored_table import Load, StoredTable
from tillcast.streaming.runner import (
    TriggerConfig,
    run_inbox,
    run_stream,
    read_table_stream,
    stream_source_path,
)

_EXPORT_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def ingest_exports(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Ingest CSV exports as they arrive, and return per-file statistics.

    Valid lines are appended to ``<output>/typed``. All others go to ``<output>/quarantine`` with their raw text
    and rejection reason, as do all records of a file with an unexpected header. ``source`` is a folder of CSV
    files or a Parquet table of their lines. In the table, no line may arrive before its file's unexpected header.
    """
    typed_table, quarantine_table, bad_header_table, stats_table = (
        StoredTable(spark, f"{output}/{name}")
        for name in ("typed", "quarantine", "foreign_files", "tally")
    )

    def parse_and_write(lines: DataFrame, load: Load) -> None:
        is_valid = F.col("status") == exports.OK
        with cached(
            exports.parse_export_lines(lines, is_foreign=F.col("is_foreign"))
        ) as parsed:
            typed_table.append(
                parsed.filter(is_valid).select(
                    "file_name", "line_no", *SERIES_KEYS, "ds", "amount"
                ),
                load,
            )
            quarantine_table.append(
                parsed.filter(~is_valid).selectExpr(
                    "file_name", "line_no", "line", "status AS reason"
                ),
                load,
            )
            stats_table.merge(exports.tally_lines(parsed), _sum_counts_by_file, load)

    def process_lines(lines: DataFrame, load: Load) -> None:
        bad_header_table.append(
            lines.filter(exports.is_foreign_header()).selectExpr(
                "file_name", "true AS is_foreign"
            ),
            load,
        )
        if bad_header_table.changed_since(0):
            parse_and_write(
                ensure_parallelism(lines).join(
                    bad_header_table.read().distinct(), "file_name", "left"
                ),
                load,
            )
        else:
            parse_and_write(
                ensure_parallelism(lines).withColumn("is_foreign", F.lit(False)), load
            )

    def process_files(files: DataFrame, load: Load) -> None:
        has_bad_header = csv_folders.header() != F.struct(
            F.lit(1).cast("long"), F.lit(exports.EXPORT_HEADER)
        )
        parse_and_write(
            csv_folders.read_lines(files.withColumn("is_foreign", has_bad_header)), load
        )

    if tables.is_parquet_table(spark, source):
        stream = (
            pace.reader(spark)
            .schema(_EXPORT_LINES_SCHEMA)
            .parquet(stream_source_path(spark, source))
        )
        n_batches = run_stream(stream, output, process_lines, pace)
    else:
        n_batches = run_inbox(
            CsvInbox(spark, source, output), stats_table, process_files, pace
        )
    stats_df = stats_table.read().withColumn(
        "total_sales", F.col("total_sales").cast(MONEY_TYPE)
    )
    return finish("ingest exports", stats_df, batches=n_batches)


def track_daily_sales(
    spark: SparkSession, source: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> JobResult:
    """Maintain daily totals from the sales stream, updating past days when late data arrives."""
    return _run_sales_stream(spark, source, maintained.DailySales(spark, output), pace)


def track_eligibility(
    spark: SparkSession,
    source: str,
    output: str,
    more_than: int = ELIGIBLE_AFTER_DAYS,
    pace: TriggerConfig = TriggerConfig(),
) -> JobResult:
    """Maintain a table of the series with enough days of history to be modelled."""
    return _run_sales_stream(
        spark, source, maintained.EligibleSeries(spark, output, more_than), pace
    )


def track_fragments(
    spark: SparkSession,
    source: str,
    output: str,
    rule: FragmentRule = FragmentRule(),
    pace: TriggerConfig = TriggerConfig(),
) -> JobResult:
    """Maintain the fragment catalog, extending runs and merging them when late data fills a gap."""
    return _run_sales_stream(
        spark, source, maintained.FragmentCatalog(spark, output, rule), pace
    )


def track_next_day_forecasts(
    spark: SparkSession,
    source: str,
    output: str,
    weights: str,
    pace: TriggerConfig = TriggerConfig(),
) -> JobResult:
    """Maintain a next-day forecast for every series, using the linear model stored at ``weights``."""
    model = LinearModel.from_table(
        tables.read_table(spark, weights, tables.MODEL_WEIGHTS)
    )
    return _run_sales_stream(
        spark, source, maintained.NextDayForecasts(spark, output, model), pace
    )


def track_forecast_errors(
    spark: SparkSession,
    source: str,
    output: str,
    actuals: str,
    pace: TriggerConfig = TriggerConfig(),
) -> JobResult:
    """Maintain each model's monthly error from separate streams of forecasts and ``actuals``."""
    forecasts = read_table_stream(spark, source, tables.ISSUED_FORECASTS, pace)
    combined_stream = maintained.MonthlyErrors.delivery(
        forecasts, read_table_stream(spark, actuals, tables.DAILY, pace)
    )
    return _stream_into_table(
        combined_stream, maintained.MonthlyErrors(spark, output), pace
    )


def _run_sales_stream(
    spark: SparkSession,
    source: str,
    target: maintained.IncrementalTable,
    pace: TriggerConfig,
) -> JobResult:
    return _stream_into_table(
        read_table_stream(spark, source, tables.ARRIVING_SALES, pace), target, pace
    )


def _stream_into_table(
    stream: DataFrame, target: maintained.IncrementalTable, pace: TriggerConfig
) -> JobResult:
    n_batches = run_stream(stream, target.table.location, target.apply, pace)
    return finish(
        f"stream into {target.table.location}", target.table.read(), batches=n_batches
    )


def _sum_counts_by_file(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in tallies.columns[1:])
    )
