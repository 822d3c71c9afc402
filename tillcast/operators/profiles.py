"""Low-cost profiling of large tables, using sketches whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEYS

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def estimate_stage_sizes(sales: DataFrame) -> DataFrame:
    """Return exact row counts and estimated series and daily row counts, per month and for period ``all``.

    The monthly sketches are merged for ``all``, so the sales rows are scanned once and never shuffled.
    """

    def hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), _REGISTER_BITS)

    def estimate_distinct(sketch_col: str) -> Column:
        # A self-union makes the estimate depend only on the registers, not on insertion order.
        merged = F.hll_union_agg(sketch_col)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(sketch_col)

    monthly_stats = sales.groupBy(F.trunc("ds", "month").alias("month")).agg(
        F.count("*").alias("n_lines"),
        hll_sketch(*SERIES_KEYS).alias("n_series"),
        hll_sketch(*SERIES_KEYS, "ds").alias("n_daily_rows"),
    )
    month = F.substring_index(F.col("month").cast("string"), "-", 2)
    by_period = monthly_stats.withColumn(
        "period", F.explode(F.array(month, F.lit("all")))
    ).groupBy("period")
    return by_period.agg(
        F.sum("n_lines").alias("n_lines"),
        estimate_distinct("n_series"),
        estimate_distinct("n_daily_rows"),
    )


def quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct``, with exact ``n``, ``low`` and ``high`` and an approximate ``quantile``."""
    stats = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.percentile_approx(
            value_col, [percent / 100 for percent in percents], _QUANTILE_ACCURACY
        ).alias("quantile"),
    )
    labelled = stats.withColumn("pct", F.lit(list(percents)))
    return labelled.select(
        *keys, "n", "low", "high", F.inline(F.arrays_zip("pct", "quantile"))
    )


def find_heavy_series(sales: DataFrame, min_fraction: float = 0.002) -> DataFrame:
    """Return the series that account for at least ``min_fraction`` of all rows.

    Counts are aggregated map-side and the total reuses the same shuffle, so exact counting is as cheap
    here as a frequent-items sketch would be.
    """
    counts = sales.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_lines"))
    with_total = counts.withColumn(
        "total_lines", counts.select(F.sum("n_lines")).scalar()
    )
    return with_total.filter(F.col("n_lines") / F.col("total_lines") >= min_fraction)
