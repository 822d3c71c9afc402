"""Tests for incremental batch and streaming updates under replayed, out-of-order and interrupted loads."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import awkward_tables, support
from tests.support import (
    DAILY_SCHEMA,
    SALES_SCHEMA,
    assert_matches_sql,
    make_daily_rows,
    day,
    make_timestamp,
    collect_sorted_rows,
    setting,
    append_parquet,
    table,
)
from tillcast.errors import InvalidInputError, MissingInputError
from tillcast.operators.daily import combine_daily
from tillcast.operators.features import FeatureSet
from tillcast.operators.fragments import FragmentRule
from tillcast.plans import incremental, maintained
from tillcast.plans.feature_table import FeatureTable
from tillcast.queries import upkeep_sql
from tillcast.sources import filesystem, tables
from tillcast.sources.stored_table import Load, StoredTable, month_partition
from tillcast.sources.tables import read_table, table_location
from tillcast.sources.versions import version_folder, version_numbers
from tillcast.streaming import jobs
from tillcast.streaming.runner import TriggerConfig

ONE_FILE_PER_BATCH = TriggerConfig(max_files=1)


def split_into_random_batches(rows: list[tuple], count: int) -> list[list[tuple]]:
    shuffled = random.Random(0).sample(rows, len(rows))
    return [shuffled[offset::count] for offset in range(count)]


def write_in_batches(spark, rows, schema, location, count=3) -> str:
    for batch in split_into_random_batches(rows, count):
        append_parquet(spark, batch, schema, location)
    return str(location)


def run_with_crash_and_restart(job, monkeypatch, after_commits: int):
    """Crash ``job`` right after commit number ``after_commits``, before it is recorded elsewhere, then rerun it."""
    commit, commits = filesystem.write_bytes, []

    def commit_then_crash(*args):
        commits.append(commit(*args))
        if len(commits) == after_commits:
            raise ConnectionError("machine lost")

    with (
        monkeypatch.context() as patch,
        pytest.raises((ConnectionError, PySparkException), match="machine lost"),
    ):
        patch.setattr(filesystem, "write_bytes", commit_then_crash)
        job()
    return job()


@pytest.fixture
def plans_written_by(spark, monkeypatch, capsys):
    """Run a job with AQE and automatic broadcast joins disabled, and return the physical plan of each write."""

    def capture_plans(job) -> list[str]:
        dataframe_cls = type(spark.range(0))
        with (
            monkeypatch.context() as patch,
            setting(spark, "spark.sql.adaptive.enabled", "false"),
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        ):
            get_writer = dataframe_cls.write.fget
            patch.setattr(
                dataframe_cls,
                "write",
                property(lambda df: df.explain() or get_writer(df)),
            )
            job()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    return capture_plans


def test_upsert_preserves_null_keys_duplicates_and_other_partitions(spark, output):
    target = StoredTable(spark, output, month_partition())
    merge_keys = ["family", "branch", "ds"]
    unchanged_rows = make_daily_rows(None, "b", [0]) + make_daily_rows(
        "a", "b", [1, 1, 40]
    )
    updates = make_daily_rows(None, "b", [0], lambda _: 2) + make_daily_rows(
        "a", "b", [0, 0, 2, 70], lambda _: 2
    )
    target.replace(
        table(spark, unchanged_rows + make_daily_rows("a", "b", [0, 0]), DAILY_SCHEMA)
    )
    for rows in (updates, []):
        target.upsert(table(spark, rows, DAILY_SCHEMA), merge_keys)
        assert collect_sorted_rows(target.read()) == collect_sorted_rows(
            table(spark, unchanged_rows + updates, DAILY_SCHEMA)
        )
    assert sorted(target.changed_since(1)) == [202401, 202403]


def test_merge_rewrites_only_affected_partitions(spark, output):
    target = StoredTable(spark, output, month_partition())
    target.replace(table(spark, make_daily_rows("a", "b", range(91)), DAILY_SCHEMA))
    original_df = target.read()
    for batch_id in (1, 1, 2):
        target.merge(
            table(spark, make_daily_rows("a", "b", [40]), DAILY_SCHEMA),
            lambda df: df.distinct(),
            Load("night", batch_id),
        )
    assert list(version_numbers(spark, output)) == [3, 2, 1]
    assert [path.name for path in Path(output, "v00000003").glob("part=*")] == [
        "part=202402"
    ]
    assert target.superseded_folders() == [f"{output}/v00000002"]
    assert collect_sorted_rows(read_table(spark, output)) == collect_sorted_rows(
        original_df
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, output):
    target = StoredTable(spark, output, month_partition())
    daily_df = table(spark, make_daily_rows("a", "b", [0]), DAILY_SCHEMA)
    target.merge(daily_df, combine_daily, Load("first"))
    with pytest.raises(PySparkException, match="disk full"):
        target.merge(
            daily_df,
            lambda df: df.filter(F.raise_error("disk full").isNull()),
            Load("second"),
        )
    assert collect_sorted_rows(target.read(), "y") == [(1,)]
    target.merge(daily_df, combine_daily, Load("second"))
    assert collect_sorted_rows(target.read(), "y") == [(2,)]


def test_sales_are_merged_exactly_once_regardless_of_batching(
    spark, awkward_dir, output, monkeypatch
):
    sales_path = table_location(awkward_dir, "till_lines")
    history_path = table_location(awkward_dir, "daily_history")
    incremental.merge_daily_sales(
        spark, sales_path, output, history_path, until=make_timestamp(50, 2)
    )
    run_with_crash_and_restart(
        lambda: incremental.merge_daily_sales(
            spark, sales_path, output, history_path, n_loads=3
        ),
        monkeypatch,
        1,
    )
    rerun_result = incremental.merge_daily_sales(
        spark, sales_path, output, history_path, n_loads=2
    )
    assert_matches_sql(rerun_result.table, awkward_dir, upkeep_sql.MERGE_DAILY_HISTORY)


@pytest.mark.parametrize(
    ("job", "schema", "stored"),
    [
        (incremental.merge_daily_sales, SALES_SCHEMA, ""),
        (incremental.refresh_fragments, SALES_SCHEMA, "/catalog"),
        (incremental.refresh_features, SALES_SCHEMA, ""),
        (incremental.upsert_forecasts, support.FORECASTS_SCHEMA, ""),
    ],
    ids=["daily", "fragments", "features", "forecasts"],
)
def test_late_file_with_equal_or_older_timestamps_is_loaded_once(
    spark, tmp_path, output, job, schema, stored
):
    for batch in split_into_random_batches(
        (
            awkward_tables.till_lines()
            if schema == SALES_SCHEMA
            else awkward_tables.issued_forecasts()
        ),
        2,
    ):
        source = append_parquet(spark, batch, schema, tmp_path / "source")
        job(spark, source, output)
    assert job(spark, source, output).report["loads"] == 2
    job(spark, source, str(tmp_path / "rebuilt"))
    assert collect_sorted_rows(
        read_table(spark, output + stored)
    ) == collect_sorted_rows(read_table(spark, f"{tmp_path}/rebuilt{stored}"))


def test_rewritten_source_is_not_double_counted(spark, tmp_path, output):
    def merge(name: str, days) -> list[tuple]:
        source = append_parquet(
            spark,
            support.make_sales_rows("a", "b", days),
            SALES_SCHEMA,
            tmp_path / name,
        )
        return collect_sorted_rows(
            incremental.merge_daily_sales(spark, source, output).table, "y"
        )

    assert merge("first", range(3)) == [(1,)] * 3
    assert merge("grown", range(5)) == [(1,)] * 5
    assert merge("grown again", range(6)) == [(1,)] * 6
    with pytest.raises(InvalidInputError, match="rewritten with other rows"):
        merge("amended", [*range(7), 2])


def test_resuming_load_raises_when_source_files_are_missing(
    spark, tmp_path, output, monkeypatch
):
    sources = iter(
        [
            append_parquet(
                spark,
                support.make_sales_rows("a", "b", [d]),
                SALES_SCHEMA,
                tmp_path / str(d),
            )
            for d in (0, 1)
        ]
    )
    with pytest.raises(MissingInputError, match="An unfinished load needs"):
        run_with_crash_and_restart(
            lambda: incremental.merge_daily_sales(spark, next(sources), output),
            monkeypatch,
            1,
        )


def count_last_written_rows(stored_table: StoredTable) -> int:
    files = Path(version_folder(stored_table.location, stored_table.version())).rglob(
        "*.parquet"
    )
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_task_count_scales_with_batch_size(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    file_counts = []
    for n_series in (20 * cores, 60 * cores):
        eligible = maintained.EligibleSeries(
            spark, str(tmp_path / str(n_series)), more_than=2
        )
        eligible.rows_per_task = 20 * 5
        sales = [
            sale
            for n in range(n_series)
            for sale in support.make_sales_rows(str(n), "b", range(5))
        ]
        eligible.apply(table(spark, sales, SALES_SCHEMA), Load("night"))
        assert collect_sorted_rows(eligible.table.read()) == sorted(
            (str(n), "b", make_timestamp(3, 2), 3, 5) for n in range(n_series)
        )
        file_counts.append(len(eligible.state.read().inputFiles()))
    assert file_counts == [cores, 3 * cores]


def test_new_daily_actual_adds_one_row_to_error_state(spark, awkward_dir, output):
    errors = maintained.MonthlyErrors(spark, output)
    forecasts_df = table(
        spark, awkward_tables.issued_forecasts(), support.FORECASTS_SCHEMA
    )
    *history, last_row = awkward_tables.daily_history()
    for batch_id, actual_rows in enumerate((history, [last_row])):
        errors.apply(
            errors.delivery(forecasts_df, table(spark, actual_rows, DAILY_SCHEMA)),
            Load("night", batch_id),
        )
    assert count_last_written_rows(errors.state) == 1
    assert_matches_sql(
        errors.table.read(), awkward_dir, upkeep_sql.STREAM_FORECAST_ERRORS
    )


def test_initial_batch_is_aggregated_and_cached_once(spark, output, plans_written_by):
    errors = maintained.MonthlyErrors(spark, output)
    forecasts_df = table(
        spark,
        [(1, "m", "a", "b", day(0), [3.0], make_timestamp(1))],
        support.FORECASTS_SCHEMA,
    )
    batch_df = errors.delivery(
        forecasts_df, table(spark, make_daily_rows("a", "b", [1]), DAILY_SCHEMA)
    )
    _, write_plan = plans_written_by(lambda: errors.apply(batch_df, Load("night")))
    # Spark plans one aggregation as a partial and a final step.
    assert (
        write_plan.count("HashAggregate"),
        write_plan.count("InMemoryRelation"),
    ) == (2, 1)


def test_forecasts_and_actuals_with_nulls_and_duplicates_join_consistently_across_batches(
    spark, output
):
    def make_forecast(
        forecast_id: int, family: str | None, *yhat: float | None
    ) -> tuple:
        return forecast_id, "m", family, "b", day(0), list(yhat), make_timestamp(1)

    errors = maintained.MonthlyErrors(spark, output)
    forecasts = [
        make_forecast(1, "a", 4.0, None, 4.0),
        make_forecast(2, None, 4.0),
        make_forecast(3, "a"),
    ] * 2
    actuals = (
        make_daily_rows("a", "b", [1, 1, 2])
        + make_daily_rows("a", "b", [1], lambda _: 3)
        + make_daily_rows(None, "b", [1])
    )
    for batch_id, (forecast_rows, actual_rows, expected) in enumerate(
        [
            (forecasts, actuals, (2, 2.0)),
            ([], [], (2, 2.0)),
            (
                forecasts,
                actuals + make_daily_rows("a", "b", [3, 3], lambda _: 9),
                (3, 3.0),
            ),
            ([make_forecast(4, "a", None, 8.0)] * 2, [], (4, 4.0)),
        ]
    ):
        batch_df = errors.delivery(
            table(spark, forecast_rows, support.FORECASTS_SCHEMA),
            table(spark, actual_rows, DAILY_SCHEMA),
        )
        errors.apply(batch_df, Load("night", batch_id))
        assert collect_sorted_rows(errors.table.read(), "n_pairs", "mae") == [expected]
    assert errors.state.read().count() == 7


def test_many_batches_are_compacted_into_few_partitions(spark, awkward_dir, output):
    eligible = maintained.EligibleSeries(spark, output)
    first_batch, *other_batches = split_into_random_batches(
        awkward_tables.till_lines(), 40
    )
    for batch_id, batch in enumerate(
        [
            first_batch + [sale for batch in other_batches[8:] for sale in batch],
            *other_batches[:8],
        ]
    ):
        eligible.apply(table(spark, batch, SALES_SCHEMA), Load("night", batch_id))
    assert (
        sorted(eligible.state.changed_since(0))
        == sorted(eligible.table.changed_since(0))
        == [8, 9]
    )
    assert_matches_sql(
        read_table(spark, output), awkward_dir, upkeep_sql.STREAM_SERIES_ELIGIBILITY
    )


def test_history_can_be_backfilled_after_sales(spark, awkward_dir, output):
    sales_path = table_location(awkward_dir, "till_lines")
    history_path = table_location(awkward_dir, "daily_history")
    incremental.merge_daily_sales(spark, sales_path, output)
    result = incremental.merge_daily_sales(spark, sales_path, output, history_path)
    assert_matches_sql(result.table, awkward_dir, upkeep_sql.MERGE_DAILY_HISTORY)


def test_job_rejects_output_written_by_another_job(spark, awkward_dir, output):
    sales_path = table_location(awkward_dir, "till_lines")
    incremental.merge_daily_sales(spark, sales_path, output)
    with pytest.raises(InvalidInputError, match="choose a new output"):
        jobs.track_daily_sales(spark, sales_path, output)


def test_catalog_refresh_does_not_require_previously_loaded_sales(
    spark, awkward_dir, tmp_path, output
):
    sales = awkward_tables.till_lines()
    cutoff = make_timestamp(182)
    old_source = append_parquet(
        spark,
        [sale for sale in sales if sale[-1] < cutoff],
        SALES_SCHEMA,
        tmp_path / "old",
    )
    new_source = append_parquet(
        spark,
        [sale for sale in sales if sale[-1] >= cutoff],
        SALES_SCHEMA,
        tmp_path / "new",
    )
    incremental.refresh_fragments(spark, old_source, output)
    changes_df = incremental.refresh_fragments(spark, new_source, output).table
    assert_matches_sql(changes_df, awkward_dir, upkeep_sql.REFRESH_FRAGMENTS)
    assert set(
        collect_sorted_rows(
            incremental.refresh_fragments(spark, new_source, output).table, "action"
        )
    ) == {("same",)}
    assert_matches_sql(
        read_table(spark, f"{output}/daily"), awkward_dir, upkeep_sql.STREAM_DAILY_SALES
    )


def test_late_sale_filling_gap_merges_fragments(spark, tmp_path, output):
    sales = support.make_sales_rows(
        "a", "b", [*range(100), *range(101, 201)]
    ) + support.make_sales_rows("a", "b", [100], delay=300)
    source = append_parquet(spark, sales, SALES_SCHEMA, tmp_path / "sales")
    incremental.refresh_fragments(spark, source, output, until=make_timestamp(300))
    changes_df = incremental.refresh_fragments(spark, source, output).table
    assert collect_sorted_rows(changes_df, "action", "old_total", "new_total") == [
        ("changed", 100, 201),
        ("removed", 100, None),
    ]


def test_refresh_scans_new_sales_once_for_ledger_and_once_for_both_tables(
    spark, tmp_path, output, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    count_row_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        tables,
        "read_table",
        lambda *args: read_table(*args).filter(count_row_udf("family")),
    )
    for batch_id, days in enumerate((range(100), range(100, 110))):
        folder = append_parquet(
            spark,
            support.make_sales_rows("a", "b", days),
            SALES_SCHEMA,
            tmp_path / "sales" / f"night={batch_id}",
        )
        for file in Path(folder).iterdir():
            os.utime(file, (1.7e9 + batch_id, 1.7e9 + batch_id))

    for until, expected in (
        (make_timestamp(101), 110 + 100),
        (None, 10 + 10),
        (None, 0),
    ):
        rows_read.value = 0
        result = incremental.refresh_fragments(
            spark, str(tmp_path / "sales"), output, until
        )
        assert rows_read.value == expected
    assert collect_sorted_rows(result.table, "action", "new_total") == [("same", 110)]


def test_refresh_handles_nulls_and_records_no_load_when_no_sales_are_due(
    spark, tmp_path, output
):
    def refresh(until=None) -> tuple[int, list[tuple]]:
        result = incremental.refresh_fragments(spark, source, output, until)
        return result.report["loads"], collect_sorted_rows(
            result.table, "action", "new_total"
        )

    source = append_parquet(spark, [], SALES_SCHEMA, tmp_path / "sales")
    assert refresh() == (1, [])
    rows_with_nulls = [
        (None, "b", make_timestamp(0), 5, make_timestamp(1)),
        ("a", "b", None, 5, make_timestamp(1)),
        ("a", "b", make_timestamp(0), None, make_timestamp(1)),
    ]
    append_parquet(
        spark,
        support.make_sales_rows("a", "b", range(101)) * 2 + rows_with_nulls,
        SALES_SCHEMA,
        source,
    )
    assert refresh(until=make_timestamp(0)) == (1, [])
    append_parquet(
        spark, [("a", "b", make_timestamp(0), 7, None)], SALES_SCHEMA, source
    )
    assert refresh() == (2, [("added", 209)])


def test_upserted_features_match_full_rebuild(spark, awkward_dir, tmp_path, output):
    features = FeatureTable(spark, output)
    sales = awkward_tables.till_lines()
    first_batch, *other_batches = split_into_random_batches(sales, 60)
    for batch_id, batch in enumerate(
        [
            [sale for batch in other_batches[1:] for sale in batch],
            first_batch,
            other_batches[0],
        ]
    ):
        changes_df = features.apply(
            table(spark, batch, SALES_SCHEMA), Load("piece", batch_id)
        )
    assert (
        features.apply(
            table(spark, first_batch, SALES_SCHEMA), Load("piece", 1)
        ).count()
        == 0
    )
    features.table.upsert(changes_df.drop("action"), ["family", "branch", "ds"])

    source = table_location(awkward_dir, "till_lines")
    rebuild_path = str(tmp_path / "rebuilt")
    incremental.refresh_features(spark, source, rebuild_path)
    assert (
        incremental.refresh_features(spark, source, rebuild_path).report["changed_rows"]
        == 0
    )
    assert collect_sorted_rows(features.table.read()) == collect_sorted_rows(
        read_table(spark, rebuild_path)
    )


def test_late_sales_shuffle_stored_features_once_for_diff_and_once_for_upsert(
    spark, output, plans_written_by
):
    features = FeatureTable(spark, output)
    features.apply(
        table(spark, support.make_sales_rows("a", "b", range(60)), SALES_SCHEMA),
        Load("on time"),
    )
    late_sales_df = table(spark, support.make_sales_rows("a", "b", [30]), SALES_SCHEMA)
    diff_plan, upsert_plan = plans_written_by(
        lambda: features.apply(late_sales_df, Load("late"))
    )
    # The second shuffle in the diff plan aggregates the late sales.
    assert [plan.count("- Exchange ") for plan in (diff_plan, upsert_plan)] == [2, 1]


def test_late_sales_with_nulls_and_duplicates_update_only_affected_days(spark, output):
    features = FeatureTable(spark, output, FeatureSet(lags=(3,), means=()))
    on_time_rows = support.make_sales_rows(
        "a", "b", [*range(25, 40), *range(41, 50)]
    ) + support.make_sales_rows("other", "b", range(50))
    features.apply(table(spark, on_time_rows, SALES_SCHEMA), Load("on time"))
    rows_with_nulls = [
        (None, "b", make_timestamp(31), 5, make_timestamp(60)),
        ("a", "b", None, 5, make_timestamp(60)),
        ("a", "b", make_timestamp(40), None, None),
    ]
    changes_df = features.apply(
        table(
            spark,
            support.make_sales_rows("a", "b", [31]) * 2 + rows_with_nulls,
            SALES_SCHEMA,
        ),
        Load("late"),
    )
    assert collect_sorted_rows(changes_df, "ds", "action", "y", "lag_3") == [
        (day(31), "updated", 3, 1),
        (day(34), "updated", 1, 3),
        (day(40), "inserted", 0, 1),
        (day(41), "updated", 1, 1),
        (day(42), "updated", 1, 1),
    ]
    assert features.apply(table(spark, [], SALES_SCHEMA), Load("none")).count() == 0
    assert features.table.read().count() == 75


def test_forecast_upsert_is_idempotent(spark, awkward_dir, output):
    source = table_location(awkward_dir, "issued_forecasts")
    incremental.upsert_forecasts(spark, source, output, n_loads=4)
    current_df = incremental.upsert_forecasts(spark, source, output).table
    columns = ["model_name", "family", "branch", "ds", "forecast_id", "cutoff", "yhat"]
    assert_matches_sql(
        current_df.select(*columns), awkward_dir, upkeep_sql.UPSERT_CURRENT_FORECASTS
    )
    assert max(version_numbers(spark, output)) == 4


@pytest.mark.parametrize(
    ("job", "crash_after", "sql"),
    [
        (jobs.track_daily_sales, 2, upkeep_sql.STREAM_DAILY_SALES),
        (jobs.track_eligibility, 4, upkeep_sql.STREAM_SERIES_ELIGIBILITY),
        (jobs.track_fragments, 5, upkeep_sql.STREAM_FRAGMENTS),
        (jobs.track_next_day_forecasts, 3, upkeep_sql.STREAM_NEXT_DAY_FORECAST),
    ],
    ids=["daily", "eligibility", "fragments", "next day"],
)
def test_sales_streams_handle_out_of_order_data_and_recover_from_crash(
    spark, awkward_dir, tmp_path, output, monkeypatch, job, crash_after, sql
):
    source = write_in_batches(
        spark, awkward_tables.till_lines(), SALES_SCHEMA, tmp_path / "sales"
    )
    extra_args = (
        [table_location(awkward_dir, "model_weights")]
        if job is jobs.track_next_day_forecasts
        else []
    )
    result = run_with_crash_and_restart(
        lambda: job(spark, source, output, *extra_args, pace=ONE_FILE_PER_BATCH),
        monkeypatch,
        crash_after,
    )
    assert_matches_sql(result.table, awkward_dir, sql)


def test_forecast_is_retracted_on_gap_and_restored_after_backfill(
    spark, awkward_dir, tmp_path, output
):
    weights_path = table_location(awkward_dir, "model_weights")
    counts = []
    for days in (range(14), [15], [14]):
        source = append_parquet(
            spark,
            support.make_sales_rows("a", "b", days),
            SALES_SCHEMA,
            tmp_path / "sales",
        )
        counts.append(
            jobs.track_next_day_forecasts(
                spark, source, output, weights_path
            ).table.count()
        )
    assert counts == [1, 0, 1]


def test_rule_change_recomputes_output_unless_state_is_insufficient(
    spark, tmp_path, output
):
    source = append_parquet(
        spark,
        support.make_sales_rows("a", "b", [*range(60), *range(70, 120)]),
        SALES_SCHEMA,
        tmp_path / "sales",
    )
    rules = [FragmentRule(), FragmentRule(min_len=50), FragmentRule()]
    assert [
        jobs.track_fragments(spark, source, output, rule).table.count()
        for rule in rules
    ] == [0, 2, 0]

    jobs.track_eligibility(spark, source, str(tmp_path / "eligible"))
    with pytest.raises(
        InvalidInputError, match="not built to keep the first 106 days known"
    ):
        jobs.track_eligibility(spark, source, str(tmp_path / "eligible"), more_than=105)


def test_stream_raises_clear_error_for_source_without_parquet(spark, tmp_path, output):
    with pytest.raises(MissingInputError, match="No Parquet file"):
        jobs.track_daily_sales(spark, str(tmp_path), output)
    (tmp_path / "sales.csv").write_text(support.EXPORT_HEADER)
    with pytest.raises(InvalidInputError, match="holds CSV"):
        jobs.track_daily_sales(spark, str(tmp_path), output)


def test_running_sales_stream_ingests_new_files(spark, tmp_path, output):
    source = append_parquet(
        spark, support.make_sales_rows("a", "b", [0]), SALES_SCHEMA, tmp_path / "sales"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.track_daily_sales,
            spark,
            source,
            output,
            TriggerConfig(every_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_parquet(
                spark,
                support.make_sales_rows("a", "b", [0], delay=30),
                SALES_SCHEMA,
                source,
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result().table, "y", "n_late") == [(2, 1)]


def test_running_export_stream_ingests_new_files(spark, tmp_path, output):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "_late.csv").write_text(
        f"{support.EXPORT_HEADER}\n1,2024-01-01,B,F,a,1,2.50\n"
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.ingest_exports,
            spark,
            str(tmp_path / "inbox"),
            output,
            TriggerConfig(every_seconds=1),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,), deadline = spark.streams.active, time.monotonic() + 300
        try:
            (tmp_path / "inbox" / "_late.csv").hardlink_to(tmp_path / "_late.csv")
            while StoredTable(spark, f"{output}/tally").version() < 2:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
        finally:
            query.stop()
    assert collect_sorted_rows(read_table(spark, f"{output}/tally")) == [
        ("_late.csv", 1, 0, 0, 2.5)
    ]


def test_error_stream_joins_forecasts_and_actuals_in_any_arrival_order(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    forecasts_path = write_in_batches(
        spark,
        awkward_tables.issued_forecasts() * 2,
        support.FORECASTS_SCHEMA,
        tmp_path / "forecasts",
    )
    actuals_path = write_in_batches(
        spark,
        awkward_tables.daily_history(),
        DAILY_SCHEMA,
        tmp_path / "actuals",
        count=2,
    )
    result = run_with_crash_and_restart(
        lambda: jobs.track_forecast_errors(
            spark, forecasts_path, output, actuals_path, ONE_FILE_PER_BATCH
        ),
        monkeypatch,
        3,
    )
    assert_matches_sql(result.table, awkward_dir, upkeep_sql.STREAM_FORECAST_ERRORS)


def test_export_lines_are_ingested_exactly_once(
    spark, awkward_dir, tmp_path, output, monkeypatch
):
    lines = awkward_tables.export_lines()
    source = write_in_batches(
        spark, lines, support.EXPORT_LINES_SCHEMA, tmp_path / "lines"
    )
    result = run_with_crash_and_restart(
        lambda: jobs.ingest_exports(spark, source, output, ONE_FILE_PER_BATCH),
        monkeypatch,
        4,
    )
    assert_matches_sql(result.table, awkward_dir, upkeep_sql.STREAM_EXPORT_INGEST)
    typed_df, quarantine_df = (
        read_table(spark, f"{output}/{name}") for name in ("typed", "quarantine")
    )
    stored_keys = collect_sorted_rows(
        typed_df, "file_name", "line_no"
    ) + collect_sorted_rows(quarantine_df, "file_name", "line_no")
    assert sorted(stored_keys) == sorted(
        (name, line_no) for name, line_no, line in lines if line_no > 1 and line
    )


def test_csv_files_are_ingested_incrementally_from_directory(spark, tmp_path, output):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert jobs.ingest_exports(spark, str(landing_dir), output).table.count() == 0
    for name, mtime in (("first one.csv", 1.7e9), ("50%+.CSV", 1.6e9)):
        (landing_dir / name).write_text(
            f"{support.EXPORT_HEADER}\n1,2024-01-01,B,F,a,1,2.50\n\nbroken\n"
        )
        os.utime(landing_dir / name, (mtime, mtime))
        result = jobs.ingest_exports(spark, str(landing_dir), output)
    assert collect_sorted_rows(result.table) == [
        ("50%+.CSV", 1, 0, 1, 2.5),
        ("first one.csv", 1, 0, 1, 2.5),
    ]
    assert (
        collect_sorted_rows(
            read_table(spark, f"{output}/quarantine"), "line_no", "reason"
        )
        == [(4, "bad_shape")] * 2
    )


def test_stream_ingests_hidden_files_and_quarantines_files_with_reordered_columns(
    spark, tmp_path
):
    record = "1,2024-01-01,B,F,a,2,99.50"
    reordered_header = (
        "Ticket,Fecha,Familia,Sucursal,Articulo,Venta neta s/IVA,Cantidad"
    )
    headers = {"_hidden.csv": support.EXPORT_HEADER, "swapped.csv": reordered_header}
    (tmp_path / "inbox").mkdir()
    for name, header in headers.items():
        (tmp_path / "inbox" / name).write_text(f"{header}\n{record}\n")
    lines = [
        (name, line_no, line)
        for name, header in headers.items()
        for line_no, line in enumerate((header, record), 1)
    ]
    for source in (
        str(tmp_path / "inbox"),
        append_parquet(spark, lines, support.EXPORT_LINES_SCHEMA, tmp_path / "lines"),
    ):
        result = jobs.ingest_exports(spark, source, f"{source} out")
        assert collect_sorted_rows(result.table) == [
            ("_hidden.csv", 1, 0, 0, 99.5),
            ("swapped.csv", 0, 0, 1, 0),
        ]
        assert collect_sorted_rows(read_table(spark, f"{source} out/quarantine")) == [
            ("swapped.csv", 2, record, "bad_header")
        ]
