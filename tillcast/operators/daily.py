"""Aggregate raw sales rows into daily time series.

This is the only step that processes raw rows. Sums are partially aggregated before the shuffle, so even a
series with a third of all sales causes no skew. Afterwards a series has at most one row per calendar day,
which bounds the size of every per-series window and group in this package.
"""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillcast.columns import MONEY_TYPE, SERIES_KEYS

# A series is modelled once it has more days than this.
ELIGIBLE_AFTER_DAYS = 100


def day_ordered_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("ds")


def unbounded_day_window(keys: Sequence[str] = SERIES_KEYS) -> WindowSpec:
    """Return a window whose frame spans the whole partition. It shares its sort with :func:`day_ordered_window`."""
    return day_ordered_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def to_dated_sales(
    sales_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "sold_at",
    value_col: str = "amount",
) -> DataFrame:
    """Add the date ``ds`` and value ``y`` to each sale, dropping rows with a null series key or timestamp."""
    return sales_df.withColumns(
        {"ds": F.col(time_col).cast("date"), "y": amount_or_zero(sales_df, value_col)}
    ).filter(has_valid_keys(keys, time_col))


def has_valid_keys(
    keys: Sequence[str] = SERIES_KEYS, time_col: str = "sold_at"
) -> Column:
    """Check that the series keys and timestamp are not null. Empty strings are valid keys."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in (*keys, time_col)))


def amount_or_zero(sales_df: DataFrame, value_col: str) -> Column:
    """Replace null and NaN in ``value_col`` with 0, preserving its type. The day still counts as a day with sales."""
    data_type = sales_df.schema[value_col].dataType
    zero = F.lit(0).cast(data_type)
    amount = (
        F.nanvl(value_col, zero)
        if isinstance(data_type, (DoubleType, FloatType))
        else F.col(value_col)
    )
    return F.coalesce(amount, zero)


def daily_totals(
    sales_df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "sold_at",
    value_col: str = "amount",
) -> DataFrame:
    """Return one row per series and day with sales, containing the total ``y`` and the row count ``n_lines``."""
    grouped = to_dated_sales(sales_df, keys, time_col, value_col).groupBy(*keys, "ds")
    return grouped.agg(F.sum("y").alias("y"), F.count("*").alias("n_lines"))


def combine_daily(*sources: DataFrame) -> DataFrame:
    """Union daily tables by column name and sum ``y`` per series and day."""
    combined_df = functools.reduce(
        DataFrame.unionByName,
        (source.select(*SERIES_KEYS, "ds", "y") for source in sources),
    )
    return combined_df.groupBy(*SERIES_KEYS, "ds").agg(
        F.sum("y").cast(MONEY_TYPE).alias("y")
    )


def build_day_bitmasks(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Encode the days present in each group as bitmasks: bit i of ``mask`` represents day ``base`` + i.

    ``df`` may contain duplicate days. Packing 64 days into a row shuffles far less data than ``distinct``.
    """
    base = F.expr("date_from_unix_date(unix_date(ds) & -64)").alias("base")
    return df.groupBy(*keys, base).agg(
        F.expr("bit_or(shiftleft(1L, unix_date(ds) & 63))").alias("mask"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )


def series_coverage(
    df: DataFrame,
    threshold_days: int = ELIGIBLE_AFTER_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return the exact distinct day count, date range, missing day count and eligibility of each series."""
    masks_df = build_day_bitmasks(df, keys)
    coverage_df = masks_df.groupBy(*keys).agg(
        F.sum(F.bit_count("mask")).alias("data_points"),
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
    )
    return coverage_df.withColumns(
        {
            "missing_days": F.datediff("last_ds", "first_ds")
            + 1
            - F.col("data_points"),
            "eligible": F.col("data_points") > threshold_days,
        }
    )


def filter_eligible_series(
    daily_df: DataFrame,
    threshold_days: int = ELIGIBLE_AFTER_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Keep the rows of series with more than ``threshold_days`` days, adding the day count as ``data_points``.

    A window count replaces an aggregation and semi-join, and reuses the shuffle and sort that later
    per-series steps need anyway.
    """
    counted_df = daily_df.withColumn(
        "data_points", F.count("*").over(unbounded_day_window(keys))
    )
    return counted_df.filter(F.col("data_points") > threshold_days)


def select_latest_days(daily_df: DataFrame, n_days: int) -> DataFrame:
    """Return the rows for the latest ``n_days`` days with sales in each series."""
    with_lead_df = daily_df.withColumn(
        "later_ds", F.lead("ds", n_days).over(day_ordered_window())
    )
    return with_lead_df.filter(F.isnull("later_ds")).drop("later_ds")
