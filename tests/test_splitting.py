"""Tests for splitting fragments and files and batching windows: exact sizes, deterministic shuffles and safe reruns."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import awkward_tables
from tests.support import (
    FILES_SCHEMA,
    SALES_SCHEMA,
    connect_duckdb,
    read_pandas_table,
    collect_sorted_rows,
    make_sales_rows,
    append_parquet,
)
from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.operators import splits
from tillcast.operators.audits import file_catalog
from tillcast.operators.splits import SplitRule, assign_splits
from tillcast.plans import splitting
from tillcast.queries import model_inputs, model_inputs_sql, preparation_sql, upkeep_sql
from tillcast.queries import splitting as reports
from tillcast.sources.tables import table_location
from tillcast.sources.versions import current_path


def sizes(assigned_df) -> list[int]:
    counts = Counter(split for (split,) in collect_sorted_rows(assigned_df, "split"))
    return [counts[split] for split in ("train", "val", "test")]


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (0, [0, 0, 0]),
        (1, [0, 0, 1]),
        (2, [1, 0, 1]),
        (7, [3, 2, 2]),
        (1000, [500, 400, 100]),
    ],
)
def test_split_sizes_are_exact(spark, total, expected):
    assert sizes(assign_splits(spark.range(total), ["id"])) == expected


def test_split_assignment_depends_only_on_seed(spark):
    items_df = spark.range(1000)
    assignments = collect_sorted_rows(assign_splits(items_df, ["id"]))
    assert (
        collect_sorted_rows(assign_splits(items_df.repartition(3), ["id"]))
        == assignments
    )
    assert (
        collect_sorted_rows(assign_splits(items_df, ["id"], SplitRule(seed=7)))
        != assignments
    )
    assert (
        450 < np.mean([item for item, split in assignments if split == "train"]) < 550
    )


def test_rejects_invalid_split_fractions():
    with pytest.raises(ValueError, match="Fractions"):
        SplitRule(train=0.8, val=0.3)


def test_split_copies_files_intact_and_rerun_replaces_output(
    spark, awkward_dir, output
):
    source = table_location(awkward_dir, "fragment_files")
    unassigned_files = {
        name: body
        for folder, name, body in awkward_tables.fragment_files()
        if not folder and name != "readme.txt"
    }
    splitting.split_fragment_files(spark, source, output, SplitRule(train=0, val=1))
    result = splitting.split_fragment_files(spark, source, output)

    assert result.report["files"] == {"train": 3, "val": 2, "test": 2}
    folder = Path(current_path(spark, output))
    written_files = {
        path: path.read_bytes()
        for split in result.report["files"]
        for path in (folder / split).iterdir()
    }
    manifest = result.table.collect()
    assert written_files == {
        folder / file.split / file.stored_as: unassigned_files[file.file_name].encode()
        for file in manifest
    }
    assert {file.file_name: file.n_bytes for file in manifest} == {
        name: len(body.encode()) for name, body in unassigned_files.items()
    }


def test_directory_with_hidden_and_empty_files_matches_table_source(
    spark, tmp_path, output
):
    bodies = {
        name: awkward_tables.body(range(n))
        for n, name in enumerate(("x.csv", "_x.csv", ".x.CSV"), start=1)
    }
    files = [
        (folder, name, body)
        for folder in ("", "train", "val", "test", "train/old", "_archive")
        for name, body in (
            bodies | {"empty.csv": "", "x.txt": "not a fragment"}
        ).items()
    ]
    source_dir = tmp_path / "real [1] 50%"
    for folder, name, body in files:
        (source_dir / folder).mkdir(parents=True, exist_ok=True)
        (source_dir / folder / name).write_text(body)
    from_folder, from_table = (
        [
            collect_sorted_rows(
                splitting.split_fragment_files(spark, source, f"{output}/splits").table
            ),
            collect_sorted_rows(splitting.read_split_folders(spark, source).table),
            collect_sorted_rows(
                splitting.validate_fragment_files(
                    spark, source, f"{output}/findings"
                ).table
            ),
        ]
        for source in (
            str(source_dir),
            append_parquet(spark, files, FILES_SCHEMA, tmp_path / "table"),
        )
    )
    assert from_folder == from_table and list(map(len, from_folder)) == [4, 18, 24]


def test_extending_split_preserves_existing_assignments(spark, tmp_path, output):
    source = append_parquet(
        spark, awkward_tables.fragment_files(), FILES_SCHEMA, tmp_path / "files"
    )
    initial_df = splitting.extend_split_assignment(spark, source, output).table
    rows_by_name = {row.file_name: row for row in initial_df.collect()}
    assert tuple(rows_by_name["good.csv"]) == ("good.csv", False, 2, "train", "train")
    assert tuple(rows_by_name["archived.csv"])[:4] == ("archived.csv", True, 0, None)
    assert sizes(initial_df.where("is_new")) == [3, 2, 1] and len(rows_by_name) == 13
    assert collect_sorted_rows(
        splitting.extend_split_assignment(spark, source, output).table
    ) == collect_sorted_rows(initial_df)

    append_parquet(
        spark, [("", f"later {i}.csv", "") for i in range(10)], FILES_SCHEMA, source
    )
    extended_df = splitting.extend_split_assignment(
        spark, source, output, SplitRule(seed=1)
    ).table
    assert collect_sorted_rows(
        extended_df.where("file_name NOT LIKE 'later%'")
    ) == collect_sorted_rows(initial_df)
    assert sizes(extended_df.where("file_name LIKE 'later%'")) == [5, 4, 1]


def test_split_without_csv_files_raises(spark, tmp_path):
    source = append_parquet(
        spark,
        [("train", "a.csv", ""), ("val", "b.txt", ""), ("test", "c.csv", "")],
        FILES_SCHEMA,
        tmp_path / "f",
    )
    with pytest.raises(MissingInputError, match="val folder"):
        splitting.read_split_folders(spark, source)


def test_split_dataset_contains_each_fragment_once(spark, data_dir):
    catalog_df = reports.raw_to_split_dataset(spark, data_dir)
    expected = sorted(
        connect_duckdb(data_dir).sql(upkeep_sql.STREAM_FRAGMENTS).fetchall()
    )
    assert collect_sorted_rows(catalog_df.drop("split")) == expected
    assert sizes(catalog_df)[:2] == [len(expected) // 2, len(expected) * 2 // 5]


def test_split_folders_match_dataset_rows_and_splits(spark, data_dir):
    split_df = reports.raw_to_split_folders(spark, data_dir)
    expected = connect_duckdb(data_dir).sql(
        f"SELECT family, branch, ds, y::DOUBLE FROM ({preparation_sql.PREPARE_FRAGMENTS})"
    )
    assert collect_sorted_rows(
        split_df.fillna("", ["family", "branch"]), "family", "branch", "ds", "y"
    ) == sorted(expected.fetchall())
    catalog_df = file_catalog(split_df.fillna("", ["family", "branch"]))
    columns = ["family", "branch", "start_ds", "n_days", "split"]
    assert collect_sorted_rows(catalog_df, *columns) == collect_sorted_rows(
        reports.raw_to_split_dataset(spark, data_dir), *columns
    )


def test_rejects_invalid_schema_before_writing(spark, tmp_path, output):
    source = append_parquet(
        spark,
        [("a", "b", "2024-01-01")],
        "family string, branch string, sold_at string",
        tmp_path / "s",
    )
    with pytest.raises(InvalidInputError, match="sold_at is string.*amount is missing"):
        splitting.build_split_dataset(spark, source, output)
    assert not Path(output).exists()


def test_each_epoch_shuffles_all_windows_into_full_batches(spark, small_data_dir):
    batches_pdf = (
        model_inputs.training_batches(spark, small_data_dir)
        .toPandas()
        .sort_values(["batch_no", "slot_no"])
    )
    windows = connect_duckdb(small_data_dir).sql(
        f"SELECT file_name, ds FROM ({model_inputs_sql.MULTI_HORIZON_WINDOWS})"
    )
    train_files = set(
        read_pandas_table(small_data_dir, "split_rows")
        .query("split == 'train'")
        .file_name
    )
    expected = sorted(
        window for window in windows.fetchall() if window[0] in train_files
    )

    order_by_epoch = {
        epoch: tuple(zip(epoch_pdf.file_name, epoch_pdf.ds))
        for epoch, epoch_pdf in batches_pdf.groupby("epoch")
    }
    assert (
        list(order_by_epoch) == list(range(1, 11))
        and len(set(order_by_epoch.values())) == 10
    )
    for epoch, epoch_pdf in batches_pdf.groupby("epoch"):
        assert sorted(order_by_epoch[epoch]) == expected
        assert list(zip(epoch_pdf.batch_no, epoch_pdf.slot_no)) == [
            divmod(position, 32) for position in range(len(expected))
        ]
        assert epoch_pdf.file_name[:32].nunique() > 1
