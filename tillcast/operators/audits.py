"""Audit reports on data retained during preparation, gaps in series, and overlap between splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS, MONEY_TYPE, SERIES_KEYS, TRAIN
from tillcast.operators.daily import ELIGIBLE_AFTER_DAYS, has_valid_keys, amount_or_zero
from tillcast.operators.fragments import (
    FragmentRule,
    find_runs,
    label_runs,
    run_extent_aggs,
    select_fragments,
)
from tillcast.operators.splits import filter_splits


def _sum_where(value: Column, condition: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0)
    )


def stage_counts(sales_df: DataFrame, rule: FragmentRule = FragmentRule()) -> DataFrame:
    """Report the rows, series, runs and sales remaining after each preparation stage, in one scan of the raw sales."""
    # Group rows with invalid keys into a single extra series, so the raw totals need no second scan.
    key_cols = [
        F.when(has_valid_keys(), F.col(name)).alias(name) for name in SERIES_KEYS
    ]
    date_col = F.when(has_valid_keys(), F.col("sold_at").cast("date")).alias("ds")
    daily_df = sales_df.groupBy(*key_cols, date_col).agg(
        F.count("*").alias("n_lines"),
        F.sum(amount_or_zero(sales_df, "amount")).alias("y"),
    )
    runs_df = (
        label_runs(daily_df, rule.max_gap)
        .groupBy(*SERIES_KEYS, "fragment_id")
        .agg(
            F.count("*").alias("n_days"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("y").alias("y"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS)
    # A series passes a stage if and only if its longest run does, so that run is used to count the series.
    runs_df = runs_df.withColumns(
        {
            "series_days": F.sum("n_days").over(series_window),
            "is_longest": F.row_number().over(series_window.orderBy(F.desc("n_days")))
            == 1,
        }
    )
    has_key = F.isnotnull("family")
    stage_filters = {
        "raw": F.lit(True),
        "keyed": has_key,
        "daily": has_key,
        "eligible": has_key & (F.col("series_days") > rule.more_than),
        "fragments": has_key & rule.admits(F.col("series_days"), F.col("n_days")),
    }
    stage_metrics = []
    for stage, condition in stage_filters.items():
        is_daily_grain = stage not in ("raw", "keyed")
        stage_metrics.append(
            F.struct(
                F.lit(stage).alias("stage"),
                _sum_where(
                    F.col("n_days" if is_daily_grain else "n_lines"), condition
                ).alias("n_rows"),
                F.when(
                    F.lit(stage != "raw"), F.count_if(condition & F.col("is_longest"))
                ).alias("n_series"),
                F.when(F.lit(is_daily_grain), F.count_if(condition)).alias("n_runs"),
                _sum_where(F.col("y"), condition).cast(MONEY_TYPE).alias("total_sales"),
            )
        )
    return runs_df.agg(F.array(*stage_metrics).alias("stages")).select(
        F.inline("stages")
    )


def sweep_thresholds(
    days_df: DataFrame,
    max_gaps: Sequence[int] = (1, 2, 3, 7),
    min_lens: Sequence[int] = (35, 51, 100, 200, 456),
    threshold_days: int = ELIGIBLE_AFTER_DAYS,
) -> DataFrame:
    """Count the fragments, series and days retained by each ``(max_gap, min_len)`` combination.

    Runs are computed once. Only those runs, not the daily rows, are exploded for each threshold.
    """
    max_gap_col = F.explode(F.lit(list(max_gaps)))
    min_len_col = F.explode(F.lit(list(min_lens)))
    runs_df = select_fragments(
        find_runs(days_df), FragmentRule(threshold_days, min_len=1)
    )
    gap = F.datediff(
        "start_ds",
        F.lag("end_ds").over(Window.partitionBy(*SERIES_KEYS).orderBy("start_ds")),
    )
    cumulative_window = Window.partitionBy(*SERIES_KEYS, "max_gap").orderBy("start_ds")
    series_counts_df = (
        runs_df.withColumn("gap", gap)
        .withColumn("max_gap", max_gap_col)
        .withColumn(
            "run_no",
            F.count_if(F.col("gap") > F.col("max_gap")).over(cumulative_window),
        )
        .groupBy(*SERIES_KEYS, "max_gap", "run_no")
        .agg(F.sum("n_days").alias("n_days"))
        .withColumn("min_len", min_len_col)
        .filter(F.col("n_days") >= F.col("min_len"))
        .groupBy(*SERIES_KEYS, "max_gap", "min_len")
        .agg(
            F.count("*").alias("n_fragments"),
            F.lit(1).alias("n_series"),
            F.sum("n_days").alias("n_days"),
        )
    )
    grid_df = (
        days_df.sparkSession.range(1)
        .select(max_gap_col.alias("max_gap"))
        .withColumn("min_len", min_len_col)
    )
    grouped = series_counts_df.unionByName(grid_df, allowMissingColumns=True).groupBy(
        "max_gap", "min_len"
    )
    return grouped.agg(
        *(
            _sum_where(F.col(name)).alias(name)
            for name in ("n_fragments", "n_series", "n_days")
        )
    )


def _find_gaps(days_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    run_window = Window.partitionBy(*keys).orderBy("start_ds")
    gaps_df = find_runs(days_df, keys).select(
        *keys,
        F.date_add("end_ds", 1).alias("gap_start"),
        F.date_sub(F.lead("start_ds").over(run_window), 1).alias("gap_end"),
        F.col("n_days").alias("run_before"),
        F.lead("n_days").over(run_window).alias("run_after"),
    )
    return gaps_df.filter(F.isnotnull("gap_end"))


def gap_report(daily_df: DataFrame) -> DataFrame:
    """Return one row per gap within a series, flagging whether its whole branch was closed.

    The branch was open on the days around a series' gap, so it was closed throughout if and only if it has
    a gap with the same start and end dates. This allows an equi-join instead of a range join.
    """
    join_keys = ["branch", "gap_start", "gap_end"]
    closures_df = _find_gaps(daily_df, ("branch",)).select(
        *join_keys, F.lit(True).alias("closed")
    )
    return (
        _find_gaps(daily_df, SERIES_KEYS)
        .join(closures_df, join_keys, "left")
        .select(
            "family",
            *join_keys,
            (F.datediff("gap_end", "gap_start") + 1).alias("missing_days"),
            "run_before",
            "run_after",
            F.isnotnull("closed").alias("branch_closed"),
        )
    )


def file_catalog(df: DataFrame) -> DataFrame:
    """Return one row per file of a split dataset, with its series keys and date range."""
    return df.groupBy(*FILE_KEYS, *SERIES_KEYS).agg(*run_extent_aggs())


def split_counts(
    df: DataFrame, one_step_span: int = 51, multi_horizon_span: int = 35
) -> DataFrame:
    """Count files, series, rows and sliding windows per split. A span is a window's input plus target length."""

    def count_windows(row_count_col: str, span: int) -> Column:
        return F.greatest(F.col(row_count_col) - (span - 1), F.lit(0))

    grouped = file_catalog(df).groupBy("split")
    counts_df = grouped.agg(
        F.count("*").alias("n_files"),
        F.count_distinct(*SERIES_KEYS).alias("n_series"),
        F.sum("n_days").alias("n_rows"),
        F.min("start_ds").alias("first_ds"),
        F.max("end_ds").alias("last_ds"),
        F.sum(count_windows("n_days", one_step_span)).alias("one_step_windows"),
        F.sum(count_windows("n_days", multi_horizon_span)).alias(
            "multi_horizon_windows"
        ),
    )
    pooled_windows = count_windows("n_rows", one_step_span).alias("pooled_windows")
    return counts_df.select(
        *counts_df.columns[:-2], pooled_windows, *counts_df.columns[-2:]
    )


def overlap_audit(df: DataFrame) -> DataFrame:
    """Measure each validation and test file's overlap with the training split by series, branch days and date range.

    Whole fragments are randomly assigned to splits, so the splits are neither out-of-series nor out-of-time. A file
    holds consecutive days, so every metric is derived from its start and end dates without a pairwise join of files.
    """
    is_train = F.col("split") == TRAIN
    series_window = Window.partitionBy(*SERIES_KEYS)
    prev_train_end = F.max(F.when(is_train, F.col("end_ds"))).over(
        series_window.orderBy("start_ds")
    )
    next_train_start = F.min(F.when(is_train, F.col("start_ds"))).over(
        series_window.orderBy(F.desc("start_ds"))
    )
    distance = F.least(
        F.datediff("start_ds", prev_train_end), F.datediff(next_train_start, "end_ds")
    )
    holdout_files_df = (
        file_catalog(df)
        .withColumns(
            {
                "same_series_files": F.count_if(is_train).over(series_window),
                "distance": distance,
            }
        )
        .filter(~is_train)
    )

    branch_days_df = df.groupBy("branch", "ds").agg(
        F.max(is_train.cast("long")).alias("in_train")
    )
    cumulative_df = branch_days_df.withColumn(
        "through", F.sum("in_train").over(Window.partitionBy("branch").orderBy("ds"))
    )
    start_counts_df = cumulative_df.selectExpr(
        "branch", "ds AS start_ds", "through - in_train AS before"
    )
    end_counts_df = cumulative_df.selectExpr("branch", "ds AS end_ds", "through")

    days_past_train_end = F.datediff(
        "end_ds", filter_splits(df, TRAIN).select(F.max("ds")).scalar()
    )
    return (
        holdout_files_df.join(start_counts_df, ["branch", "start_ds"])
        .join(end_counts_df, ["branch", "end_ds"])
        .select(
            "file_name",
            "split",
            F.col("n_days").alias("n_rows"),
            "same_series_files",
            F.when(F.col("distance") < 0, 0)
            .otherwise(F.col("distance"))
            .alias("nearest_train_days"),
            (F.col("through") - F.col("before")).alias("same_branch_days"),
            F.greatest(F.least(days_past_train_end, "n_days"), F.lit(0)).alias(
                "days_after_train"
            ),
        )
    )
