"""Rolling-origin backtests: refit on the history up to each cutoff, then forecast the following days."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import SERIES_KEYS
from tillcast.functions.numeric import count_at_most
from tillcast.operators.fragments import find_runs


@dataclass(frozen=True)
class Backtest:
    """Cutoffs ``period`` days apart, each with ``horizon`` days to forecast and at least ``initial`` days of history.

    The methods take a group's sorted array of distinct dates, whose size is bounded by the number of calendar days.
    """

    initial: int = 365
    period: int = 90
    horizon: int = 90

    def __post_init__(self):
        if min(self.initial, self.period, self.horizon) < 1:
            raise ValueError(f"All spans must be at least one day: {self}")

    def cutoffs(self, days: Column) -> Column:
        """Generate cutoffs backwards from the last date. A cutoff with no data in its horizon is moved before the gap."""
        min_cutoff = F.date_add(days[0], self.initial)
        max_cutoff = F.date_sub(F.element_at(days, -1), self.horizon)

        def append_previous_cutoff(acc: Column, _: Column) -> Column:
            candidate = F.date_sub(F.element_at(acc, -1), self.period)
            last_observed = F.get(
                days, count_at_most(days, F.date_add(candidate, self.horizon)) - 1
            )
            adjusted = F.date_sub(last_observed, self.horizon)
            return F.array_append(
                acc, F.when(last_observed > candidate, candidate).otherwise(adjusted)
            )

        steps = F.array_repeat(
            F.lit(0),
            F.floor(F.datediff(max_cutoff, min_cutoff) / self.period).cast("int"),
        )
        return F.filter(
            F.aggregate(steps, F.array(max_cutoff), append_previous_cutoff),
            lambda cutoff: cutoff >= min_cutoff,
        )


@dataclass(frozen=True)
class ObservedDaysBacktest(Backtest):
    """A backtest whose ``initial`` span counts only days with sales, so sparse series have enough training data."""

    def cutoffs(self, days: Column) -> Column:
        """Generate evenly spaced cutoffs backwards, each with more than ``initial`` days with sales on or before it."""
        min_cutoff = F.get(days, self.initial)
        max_cutoff = F.date_sub(F.element_at(days, -1), self.horizon)
        steps = F.array_repeat(
            F.lit(0),
            F.floor(F.datediff(max_cutoff, min_cutoff) / self.period).cast("int") + 1,
        )
        return F.transform(
            steps, lambda _, step: F.date_sub(max_cutoff, step * self.period)
        )


def plan_backtest(
    df: DataFrame, backtest: Backtest = Backtest(), keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per group and cutoff, with the number of training and test days."""
    days, cutoff = F.col("days"), F.col("cutoff")
    run_days = F.sort_array(F.collect_list(F.sequence("start_ds", "end_ds")))
    group_days_df = (
        find_runs(df, keys).groupBy(*keys).agg(F.flatten(run_days).alias("days"))
    )
    n_train = count_at_most(days, cutoff).cast("long")
    n_test = count_at_most(days, F.date_add(cutoff, backtest.horizon)) - n_train
    cutoffs_df = group_days_df.withColumn("cutoff", F.explode(backtest.cutoffs(days)))
    return cutoffs_df.select(
        *keys, cutoff, n_train.alias("n_train"), n_test.alias("n_test")
    )
