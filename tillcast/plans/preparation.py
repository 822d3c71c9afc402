"""Jobs that transform raw sales into daily series, fragments and one file per fragment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FRAGMENT_KEYS, SERIES_KEYS
from tillcast.errors import InvalidInputError
from tillcast.operators.daily import (
    ELIGIBLE_AFTER_DAYS,
    daily_totals,
    day_ordered_window,
    filter_eligible_series,
)
from tillcast.operators.fragments import FragmentRule, select_fragment_rows
from tillcast.plans.result import JobResult, finish
from tillcast.sources import exports, fragment_files, tables
from tillcast.sources.exports import SalesCsv
from tillcast.sources.series_csv import (
    DAILY_COLUMNS,
    FRAGMENT_COLUMNS,
    read_series_csv,
    write_series_csv,
)
from tillcast.sources.versions import new_version


def preview_exports(spark: SparkSession, source: str, n_rows: int = 5) -> JobResult:
    """Report each export's row count, column names and first rows."""
    return JobResult(
        exports.preview_exports(exports.read_export_lines(spark, source), n_rows), {}
    )


def load_exports(
    spark: SparkSession,
    source: str,
    output: str,
    strict: bool = False,
    amount_type: str = exports.EXACT_AMOUNT,
    csv: SalesCsv = SalesCsv(),
) -> JobResult:
    """Parse sales CSV files into a typed table and a quarantine, assigning a status to every line.

    ``source`` is a CSV file, a folder of them or a Parquet table of files, and each file's columns are resolved by
    the names in ``csv``. It can also be a Parquet table of lines, which must have the export layout.

    A single pass writes three partitions: ``outcome=typed`` for valid lines, ``outcome=unkeyed`` for those missing
    a series key or date, and ``outcome=quarantine`` for malformed ones. The last two keep the raw line. With
    ``strict``, an unparseable date or header fails the job and the previous output version stays current.
    """
    status = F.col("status")
    header_metrics = None
    line_metrics = Observation()
    if (
        tables.is_parquet_table(spark, source)
        and "body" not in tables.read_table(spark, source).columns
    ):
        header_metrics = Observation()
        bad_header_file = F.min(F.when(exports.is_foreign_header(), F.col("file_name")))
        lines_df = exports.read_export_lines(spark, source).observe(
            header_metrics, bad_header_file.alias("foreign_file")
        )
        routed_df = exports.route_lines(
            exports.parse_export_lines(lines_df, amount_type)
        )
    else:
        routed_df = exports.route_lines(
            exports.parse_sales_files(spark, source, csv, amount_type)
        )
    observed_df = routed_df.observe(
        line_metrics,
        F.min(
            F.when(status == exports.BAD_DATE, F.struct("file_name", "line_no"))
        ).alias("first_bad_date"),
        *(F.count_if(status == name).alias(name) for name in exports.STATUSES),
    )
    with new_version(spark, output, schema=routed_df.schema.jsonValue()) as version:
        observed_df.write.partitionBy("outcome").parquet(version.folder)
        if header_metrics and header_metrics.get["foreign_file"]:
            raise InvalidInputError(
                f"{header_metrics.get['foreign_file']} does not start with {exports.EXPORT_HEADER}"
            )
        line_counts = dict(line_metrics.get)
        first_bad_date = line_counts.pop("first_bad_date")
        if strict and line_counts[exports.BAD_HEADER]:
            raise InvalidInputError(
                f"{source} holds files without the columns {', '.join(csv.headers.values())}"
            )
        if strict and first_bad_date:
            raise InvalidInputError(
                f"{line_counts[exports.BAD_DATE]} lines have an unreadable date,"
                f" the first being line {first_bad_date.line_no} of {first_bad_date.file_name}"
            )
    return finish("load exports", tables.read_table(spark, output), lines=line_counts)


def prepare_daily_series(
    spark: SparkSession,
    source: str,
    output: str,
    more_than: int = ELIGIBLE_AFTER_DAYS,
    strict: bool = False,
    csv: SalesCsv = SalesCsv(),
) -> JobResult:
    """Load sales CSV files with :func:`load_exports` and aggregate them to daily totals per eligible series.

    Writes the parsed and quarantined lines to ``<output>/lines``, and CSV with headers to ``<output>/daily``.
    """
    load_result = load_exports(spark, source, f"{output}/lines", strict, csv=csv)
    totals_df = daily_totals(exports.read_sales(spark, f"{output}/lines"))
    n_series, n_rows = _write_stage(
        filter_eligible_series(totals_df, more_than),
        SERIES_KEYS,
        f"{output}/daily",
        DAILY_COLUMNS,
    )
    daily_df = read_series_csv(spark, f"{output}/daily")
    return finish(
        "prepare daily series",
        daily_df,
        **load_result.report,
        series=n_series,
        daily_rows=n_rows,
    )


def prepare_fragments(
    spark: SparkSession,
    source: str,
    output: str,
    rule: FragmentRule = FragmentRule(),
    csv: SalesCsv = SalesCsv(),
) -> JobResult:
    """Segment raw sales into fragments: contiguous date ranges that are long enough to model.

    Writes CSV tables with headers to ``<output>/daily`` and ``<output>/fragments``.
    """
    daily_df = filter_eligible_series(
        daily_totals(exports.read_sales(spark, source, csv)), rule.more_than
    )
    n_series, n_days = _write_stage(
        daily_df, SERIES_KEYS, f"{output}/daily", DAILY_COLUMNS
    )
    fragments_df = select_fragment_rows(read_series_csv(spark, f"{output}/daily"), rule)
    n_fragments, n_rows = _write_stage(
        fragments_df, FRAGMENT_KEYS, f"{output}/fragments", FRAGMENT_COLUMNS
    )
    stored_df = read_series_csv(spark, f"{output}/fragments", FRAGMENT_COLUMNS).select(
        *FRAGMENT_KEYS, "ds", "y"
    )
    return finish(
        "prepare fragments",
        stored_df,
        series=n_series,
        daily_rows=n_days,
        fragments=n_fragments,
        fragment_rows=n_rows,
    )


def export_fragment_files(
    spark: SparkSession,
    source: str,
    output: str,
    rule: FragmentRule = FragmentRule(),
    csv: SalesCsv = SalesCsv(),
) -> JobResult:
    """Write one date-ordered CSV file per fragment of the raw sales, and list the files.

    The files are written to ``<output>/files``, next to the outputs of :func:`prepare_fragments`.
    """
    rendered_df = fragment_files.render_fragment_files(
        prepare_fragments(spark, source, output, rule, csv).table
    )
    with new_version(spark, f"{output}/files") as version:
        files_df = fragment_files.write_files(
            rendered_df, version.folder, F.col("stored_as")
        )
    return finish(
        "export fragment files", files_df, files=files_df.count(), folder=version.folder
    )


def _write_stage(
    df: DataFrame, keys: Sequence[str], location: str, columns: Sequence[str]
) -> tuple[int, int]:
    """Write each group's rows in date order, and return the group and row counts observed in the same pass."""
    metrics = Observation()
    flagged_df = df.withColumn(
        "opens", F.row_number().over(day_ordered_window(keys)) == 1
    )
    observed_df = flagged_df.observe(
        metrics, F.count_if("opens").alias("groups"), F.count("*").alias("rows")
    )
    write_series_csv(observed_df, location, columns)
    return metrics.get["groups"], metrics.get["rows"]
