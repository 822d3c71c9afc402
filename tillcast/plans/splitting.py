"""Assign fragments to train, val and test splits, as folders of files or as one partitioned table."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS, FRAGMENT_KEYS, SERIES_KEYS, SPLITS
from tillcast.errors import MissingInputError
from tillcast.functions.naming import storage_name
from tillcast.operators import fragments, splits
from tillcast.operators.daily import daily_totals
from tillcast.operators.fragments import FragmentRule
from tillcast.operators.splits import SplitRule
from tillcast.plans.result import JobResult, finish
from tillcast.session import ensure_parallelism
from tillcast.sources import exports, filesystem, fragment_files, tables
from tillcast.sources.exports import SalesCsv
from tillcast.sources.split_rows import measure_splits
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.versions import current_path, latest_version, new_version


def split_fragment_files(
    spark: SparkSession, source: str, output: str, rule: SplitRule = SplitRule()
) -> JobResult:
    """Copy the top-level CSV files of ``source`` into new train, val and test folders.

    The source is not modified, so the job can be rerun with different fractions or a different seed.
    """
    unassigned_df = fragment_files.read_fragment_files(spark, source, [""]).drop(
        "folder"
    )
    file_name = F.col("file_name")
    assigned_df = splits.assign_splits(unassigned_df, ["file_name"], rule)
    named_df = assigned_df.withColumn(
        "stored_as", storage_name(file_name, identity=file_name, shared=F.lit(False))
    )
    # Per-file overhead dominates when writing small files, so even a small table is spread across all cores.
    named_df = ensure_parallelism(named_df)
    with new_version(spark, output) as version:
        for split in SPLITS:
            filesystem.make_folder(spark, f"{version.folder}/{split}")
        written_df = fragment_files.write_files(
            named_df, version.folder, F.concat_ws("/", "split", "stored_as")
        )
    return finish(
        "split fragment files",
        written_df,
        files=_count_by_split(written_df),
        folder=version.folder,
    )


def extend_split_assignment(
    spark: SparkSession, source: str, output: str, rule: SplitRule = SplitRule()
) -> JobResult:
    """Assign new fragment files to splits, without changing any existing assignment.

    A file name keeps the split stored for it in ``output``, falling back to that of its current folder.
    """
    assignment_table = StoredTable(spark, output, recipe="a split assignment")
    assignment_table.require_same_recipe()
    placement_df = splits.current_placement(
        fragment_files.read_fragment_files(spark, source, ["", *SPLITS])
    )
    if assignment_table.exists():
        placement_df = placement_df.join(
            assignment_table.read(), "file_name", "left_anti"
        )
    assignment_table.append(splits.extend_placement(placement_df, rule))
    return finish(
        "extend split assignment",
        assignment_table.read(),
        files=_count_by_split(assignment_table.read()),
    )


def read_split_folders(spark: SparkSession, source: str) -> JobResult:
    """Read the CSV files in the train, val and test folders of ``source`` as one typed table."""
    files_df = fragment_files.read_fragment_files(spark, source, SPLITS)
    counts = fragment_files.folder_sizes(files_df).collect()
    split_sizes = {
        split: {"files": n_files, "rows": n_rows}
        for split, n_files, n_rows in sorted(counts)
    }
    for split in SPLITS:
        if split not in split_sizes:
            raise MissingInputError(f"No CSV file in the {split} folder of {source}")
    return finish(
        "read split folders",
        fragment_files.parse_split_files(files_df),
        splits=split_sizes,
    )


def validate_fragment_files(
    spark: SparkSession, source: str, output: str, min_len: int = FragmentRule.min_len
) -> JobResult:
    """Validate every fragment file under ``source`` against the models' input requirements, and write the results."""
    validation_df = fragment_files.validate_files(
        fragment_files.read_fragment_files(spark, source), min_len
    )
    stored_df = tables.write_table(validation_df, output)
    n_files, n_valid = stored_df.agg(F.count("*"), F.count_if("is_valid")).first()
    return finish("validate fragment files", stored_df, files=n_files, valid=n_valid)


def build_split_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    fragment_rule: FragmentRule = FragmentRule(),
    split_rule: SplitRule = SplitRule(),
    csv: SalesCsv = SalesCsv(),
) -> JobResult:
    """Build a train/val/test dataset from raw sales. The model jobs read it from ``<output>/splits``.

    Each stage is stored with the input fingerprint and settings that produced it. A rerun skips stages where
    those are unchanged, so it resumes after an interruption and recomputes only what a changed setting affects.
    """
    sales_df = exports.read_sales(spark, source, csv)
    stage_config = {
        "input": filesystem.fingerprint(spark, current_path(spark, source)),
        "layout": repr(csv),
    }

    def read_or_build_stage(
        name: str, build: Callable[[], DataFrame], partition_by: str | None = None
    ) -> DataFrame:
        version = latest_version(spark, f"{output}/{name}")
        if version and version.record.get("recipe") == stage_config:
            return tables.read_table(spark, f"{output}/{name}")
        return tables.write_table(
            build(), f"{output}/{name}", partition_by, recipe=stage_config
        )

    daily_df = read_or_build_stage("daily", lambda: daily_totals(sales_df))
    stage_config |= asdict(fragment_rule)
    fragments_df = read_or_build_stage(
        "fragments", lambda: fragments.select_fragment_rows(daily_df, fragment_rule)
    )
    file_names_df = read_or_build_stage("names", lambda: _file_names(fragments_df))
    stage_config |= asdict(split_rule)
    dataset_df = read_or_build_stage(
        "splits",
        lambda: _assign_splits_by_file(fragments_df, file_names_df, split_rule),
        partition_by="split",
    )

    catalog_df = dataset_df.groupBy(*FILE_KEYS, *SERIES_KEYS).agg(
        *fragments.run_summary_aggs()
    )
    return finish("build split dataset", catalog_df, splits=measure_splits(dataset_df))


def _file_names(fragments_df: DataFrame) -> DataFrame:
    named_df = fragments.add_fragment_file_names(
        fragments.renumber_fragments(fragments_df.select(*FRAGMENT_KEYS).distinct())
    )
    return named_df.select(*FRAGMENT_KEYS, F.col("stored_as").alias("file_name"))


def _assign_splits_by_file(
    fragments_df: DataFrame, file_names_df: DataFrame, rule: SplitRule
) -> DataFrame:
    """Assign splits by file name, so the result matches exporting the files and then splitting them."""
    return splits.attach_split(
        fragments_df, splits.assign_splits(file_names_df, ["file_name"], rule)
    )


def _count_by_split(df: DataFrame) -> dict[str, int]:
    counts_df = df.agg(
        *(F.count_if(F.col("split") == split).alias(split) for split in SPLITS)
    )
    return counts_df.first().asDict()
