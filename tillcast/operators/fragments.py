"""Detect runs of consecutive days (gaps and islands) and select those that qualify as fragments.

The models assume that the previous row is the previous day, and a missing day is unknown rather than
zero. Series are therefore split at their gaps into *runs*, and only runs long enough to train on, the
*fragments*, are modelled. All steps here share one partitioning by series.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import FRAGMENT_KEYS, MONEY_TYPE, SERIES_KEYS
from tillcast.functions.naming import fragment_label, storage_name
from tillcast.operators.daily import (
    ELIGIBLE_AFTER_DAYS,
    build_day_bitmasks,
    day_ordered_window,
    filter_eligible_series,
)


@dataclass(frozen=True)
class FragmentRule:
    """A fragment is a run of at least ``min_len`` days in a series with more than ``more_than`` days.

    A run ends where the next day with sales is more than ``max_gap`` days later.
    """

    more_than: int = ELIGIBLE_AFTER_DAYS
    min_len: int = 100
    max_gap: int = 1

    def admits(self, series_days: Column, run_days: Column) -> Column:
        """Return whether a run of ``run_days`` in a series of ``series_days`` qualifies as a fragment."""
        return (series_days > self.more_than) & (run_days >= self.min_len)


def label_runs(daily: DataFrame, max_gap: int = 1) -> DataFrame:
    """Add ``pos`` (zero-based), ``gap`` (days since the previous row), ``fragment_id`` and ``run_days``."""
    window = day_ordered_window()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.coalesce(F.datediff("ds", F.lag("ds").over(window)), F.lit(1))
    return (
        daily.withColumns(
            {"pos": F.row_number().over(window).cast("long") - 1, "gap": gap}
        )
        .withColumn(
            "fragment_id", F.count_if(F.col("gap") > max_gap).over(cumulative_window)
        )
        .withColumn("run_days", F.count("*").over(Window.partitionBy(*FRAGMENT_KEYS)))
    )


def select_fragment_rows(
    daily: DataFrame, rule: FragmentRule = FragmentRule()
) -> DataFrame:
    """Return the daily rows that belong to fragments. ``fragment_id`` also counts the excluded short runs."""
    labelled = label_runs(filter_eligible_series(daily, rule.more_than), rule.max_gap)
    return labelled.filter(F.col("run_days") >= rule.min_len).select(
        *FRAGMENT_KEYS, "ds", "y"
    )


def run_extent_aggs() -> list[Column]:
    """Return the ``start_ds``, ``end_ds`` and ``n_days`` aggregates over a run's daily rows."""
    return [
        F.min("ds").alias("start_ds"),
        F.max("ds").alias("end_ds"),
        F.count("*").alias("n_days"),
    ]


def run_summary_aggs() -> list[Column]:
    """Return the :func:`run_extent_aggs` aggregates plus ``total_sales``."""
    return [*run_extent_aggs(), F.sum("y").cast(MONEY_TYPE).alias("total_sales")]


def summarize_runs(daily: DataFrame, max_gap: int = 1) -> DataFrame:
    """Return one row per run of any length, with its ``fragment_id`` and the :func:`run_summary_aggs` columns."""
    return label_runs(daily, max_gap).groupBy(*FRAGMENT_KEYS).agg(*run_summary_aggs())


def find_runs(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the date range and length of each group's runs of consecutive days, without sales totals.

    Run boundaries are derived from day bitmasks, which avoids shuffling or sorting individual days.
    """

    def bitmask_to_dates(mask_col: str) -> Column:
        return F.expr(
            f"transform(filter(sequence(0, 63), i -> getbit({mask_col}, i) = 1), i -> date_add(base, i))"
        )

    boundaries = build_day_bitmasks(df, keys).withColumns(
        {
            "starts": F.expr("mask & ~shiftleft(mask, 1)"),
            "ends": F.expr("mask & ~shiftrightunsigned(mask, 1)"),
        }
    )
    intervals = F.inline(
        F.arrays_zip(bitmask_to_dates("starts"), bitmask_to_dates("ends"))
    ).alias("start_ds", "end_ds")
    return merge_runs(boundaries.select(*keys, intervals), keys, totals=[])


def select_fragments(runs: DataFrame, rule: FragmentRule = FragmentRule()) -> DataFrame:
    """Keep the runs that qualify as fragments. ``runs`` must contain every run of each series."""
    with_series_days = runs.withColumn(
        "series_days", F.sum("n_days").over(Window.partitionBy(*SERIES_KEYS))
    )
    return with_series_days.filter(
        rule.admits(F.col("series_days"), F.col("n_days"))
    ).drop("series_days")


def renumber_fragments(fragments: DataFrame) -> DataFrame:
    """Add ``fragment_no``, a zero-based index within each series that, unlike ``fragment_id``, has no gaps."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("fragment_id")
    return fragments.withColumn(
        "fragment_no", F.dense_rank().over(window).cast("long") - 1
    )


def fragment_catalog(
    daily: DataFrame, rule: FragmentRule = FragmentRule()
) -> DataFrame:
    """Return one row per fragment with its ID, sequence number, date range, length and total sales."""
    catalog = renumber_fragments(
        select_fragments(summarize_runs(daily, rule.max_gap), rule)
    )
    return catalog.select(
        *FRAGMENT_KEYS, "fragment_no", "start_ds", "end_ds", "n_days", "total_sales"
    )


def add_fragment_file_names(catalog: DataFrame) -> DataFrame:
    """Add each fragment's ``file_name`` label, a ``name_shared`` flag and a collision-free ``stored_as`` name."""
    label = fragment_label(F.col("family"), F.col("branch"), F.col("fragment_no"))
    fragment_key = F.to_json(F.struct(*SERIES_KEYS, "fragment_no"))
    return (
        catalog.withColumn("file_name", label)
        .withColumn(
            "name_shared", F.count("*").over(Window.partitionBy("file_name")) > 1
        )
        .withColumn(
            "stored_as",
            storage_name(F.col("file_name"), fragment_key, F.col("name_shared")),
        )
    )


def days_as_runs(daily: DataFrame) -> DataFrame:
    """Convert each daily row to a single-day run for :func:`merge_runs`."""
    return daily.select(
        *SERIES_KEYS,
        F.col("ds").alias("start_ds"),
        F.col("ds").alias("end_ds"),
        F.lit(1).cast("long").alias("n_days"),
        F.col("y").cast(MONEY_TYPE).alias("total_sales"),
    )


def merge_runs(
    runs: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    totals: Sequence[str] = ("total_sales",),
) -> DataFrame:
    """Merge overlapping or adjacent runs within each series, summing the ``totals`` columns.

    This allows exact incremental updates of stored runs without reading the underlying daily rows.
    """
    window = Window.partitionBy(*keys).orderBy("start_ds")
    prev_max_end = F.max("end_ds").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        runs.withColumn("opens", F.datediff("start_ds", prev_max_end) > 1)
        .withColumn("run_no", F.count_if("opens").over(window))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("start_ds").alias("start_ds"),
            F.max("end_ds").alias("end_ds"),
            *(F.sum(name).cast(MONEY_TYPE).alias(name) for name in totals),
        )
    )
    n_days = (F.datediff("end_ds", "start_ds") + 1).cast("long").alias("n_days")
    return merged.select(*keys, "start_ds", "end_ds", n_days, *totals)


def compare_catalogs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Join fragments on series and start date, and label each ``added``, ``removed``, ``changed`` or ``same``."""
    join_keys = [*SERIES_KEYS, "start_ds"]
    before = old.selectExpr(
        *join_keys, "end_ds AS old_end_ds", "total_sales AS old_total"
    )
    after = new.selectExpr(
        *join_keys, "end_ds AS new_end_ds", "total_sales AS new_total"
    )
    action = (
        F.when(F.isnull("old_end_ds"), "added")
        .when(F.isnull("new_end_ds"), "removed")
        .when(F.expr("old_end_ds = new_end_ds AND old_total = new_total"), "same")
        .otherwise("changed")
    )
    joined = before.join(after, join_keys, "full")
    return joined.select(
        *join_keys,
        "old_end_ds",
        "new_end_ds",
        "old_total",
        "new_total",
        action.alias("action"),
    )
