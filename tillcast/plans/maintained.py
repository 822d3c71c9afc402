"""Tables that are maintained incrementally from batches of new rows, in both batch and streaming jobs.

These tables accept arbitrarily late data, so their state cannot be evicted by a watermark. It is stored as
Parquet instead of in executor state stores, and holds only what exact results require. Updates are
idempotent and do not depend on batch order or batch boundaries.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import MONEY_TYPE, SERIES_KEYS
from tillcast.errors import InvalidInputError
from tillcast.functions.calendar import is_late
from tillcast.models.linear import LinearModel
from tillcast.operators import forecasts, fragments
from tillcast.operators.daily import (
    ELIGIBLE_AFTER_DAYS,
    combine_daily,
    daily_totals,
    to_dated_sales,
    select_latest_days,
)
from tillcast.operators.evaluation import errors_by
from tillcast.operators.fragments import FragmentRule
from tillcast.session import cached, partition_by_size
from tillcast.sources.stored_table import Load, StoredTable, month_partition


class IncrementalTable(ABC):
    """Base class for a stored ``table`` that is updated one batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition: Column | None = None,
        recipe: str = "",
    ):
        self.table = StoredTable(spark, location, partition, recipe)

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: Load) -> None:
        """Apply one batch, skipping it if it has already been applied."""


class DailySales(IncrementalTable):
    """Daily totals with line counts and late-arrival metrics. A late row updates the total for its sale date."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(
            spark, location, month_partition(), recipe="daily sales with their lateness"
        )
        self.table.require_same_recipe()

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        self.add(self.summarize(batch_df), load)

    def add(self, daily_df: DataFrame, load: Load) -> None:
        """Merge a batch aggregated by :meth:`summarize` into the table."""
        self.table.merge(daily_df, self._combine, load)

    @staticmethod
    def summarize(batch_df: DataFrame) -> DataFrame:
        """Aggregate a batch to daily totals per series."""
        by_day = to_dated_sales(batch_df).groupBy(*SERIES_KEYS, "ds")
        return by_day.agg(
            F.sum("y").alias("y"),
            F.count("*").alias("n_lines"),
            F.count_if(is_late(F.col("ds"), F.col("loaded_at"))).alias("n_late"),
            F.max("loaded_at").alias("last_loaded_at"),
        )

    @staticmethod
    def _combine(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(*SERIES_KEYS, "ds").agg(
            F.sum("y").cast(MONEY_TYPE).alias("y"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_late").alias("n_late"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )


class DerivedTable(IncrementalTable):
    """A published ``table`` that is computed per series from a compact ``state`` table.

    Each batch appends its summary to the state, and only the changed rows to the table. Write volume is
    therefore proportional to the batch size, regardless of the length of the history.

    Changing ``recipe`` republishes the whole table. Changing ``state_recipe`` is rejected, because it would
    require rows that the state has already discarded.

    Series are combined in tasks of about ``rows_per_task`` rows, so more data means more tasks, not larger ones.
    """

    rows_per_task = 200_000

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        recipe: str = "",
        state_recipe: str = "",
    ):
        super().__init__(spark, location, recipe=recipe)
        self.state = StoredTable(
            spark, f"{location}/state", recipe=f"{state_recipe}, by delivery"
        )
        self.state.require_same_recipe()

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        with cached(self.summarize(batch_df)) as summary_df:
            self.add(summary_df, load)

    def add(self, summary_df: DataFrame, load: Load) -> None:
        """Apply a batch already reduced to state rows. ``summary_df`` is read twice, so it should be cached."""
        if not self.state.has_applied(load):
            self.state.append(
                self._combine_by_series(summary_df), load, self._combine_by_series
            )
        self.catch_up()

    def catch_up(self) -> None:
        """Publish every series whose state is newer than the table. This also recovers an interrupted run."""
        latest_load = Load("state", self.state.version())
        if self.table.has_applied(latest_load):
            return
        state_df = self.state.read()
        stale_keys_df = None
        published_version = self.table.mark_of(latest_load.source)
        if published_version is not None:
            stale_keys_df = self.state.read(
                self.state.changed_since(published_version)
            ).select(*SERIES_KEYS)
            state_df = state_df.join(stale_keys_df, list(SERIES_KEYS), "left_semi")
        self.table.restate(
            self.publish(self._combine_by_series(state_df)), stale_keys_df, latest_load
        )

    def _combine_by_series(self, state_df: DataFrame) -> DataFrame:
        return self.combine(
            partition_by_size(state_df, SERIES_KEYS, self.rows_per_task)
        )

    @abstractmethod
    def summarize(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a batch to state rows."""

    @abstractmethod
    def combine(self, state_df: DataFrame) -> DataFrame:
        """Compact the state to the rows still needed. Must be associative and commutative."""

    @abstractmethod
    def publish(self, state_df: DataFrame) -> DataFrame:
        """Compute the published rows from the complete, combined state of each series."""


class FragmentCatalog(DerivedTable):
    """The fragments of every series. The state holds runs of consecutive days, which merge when a gap is filled."""

    def __init__(
        self, spark: SparkSession, location: str, rule: FragmentRule = FragmentRule()
    ):
        if rule.max_gap != 1:
            raise InvalidInputError(
                "A maintained catalog supports only runs of consecutive days"
            )
        super().__init__(spark, location, repr(rule), state_recipe="all runs")
        self.rule = rule

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return fragments.days_as_runs(daily_totals(batch_df))

    def combine(self, state_df: DataFrame) -> DataFrame:
        return fragments.merge_runs(state_df)

    def publish(self, state_df: DataFrame) -> DataFrame:
        return fragments.select_fragments(state_df, self.rule)


class EligibleSeries(DerivedTable):
    """The series with enough days to model, and when each became eligible.

    The state holds each series' runs, used to count its days, plus single-day rows with a ``known_at`` for the
    earliest-arriving days. More rows can only move the eligibility time earlier, so the arrival times of the
    other days are never needed.
    """

    def __init__(
        self, spark: SparkSession, location: str, more_than: int = ELIGIBLE_AFTER_DAYS
    ):
        super().__init__(
            spark, location, state_recipe=f"the first {more_than + 1} days known"
        )
        self.more_than = more_than

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        arrivals_df = (
            to_dated_sales(batch_df)
            .groupBy(*SERIES_KEYS, "ds")
            .agg(F.min("loaded_at").alias("known_at"))
        )
        return arrivals_df.selectExpr(
            *SERIES_KEYS, "ds AS start_ds", "ds AS end_ds", "known_at"
        )

    def combine(self, state_df: DataFrame) -> DataFrame:
        by_interval = state_df.groupBy(*SERIES_KEYS, "start_ds", "end_ds")
        arrival_rank = F.rank().over(
            Window.partitionBy(*SERIES_KEYS).orderBy(F.asc_nulls_last("known_at"))
        )
        is_early = F.isnotnull("known_at") & (arrival_rank <= self.more_than + 1)
        ranked_df = by_interval.agg(F.min("known_at").alias("known_at")).withColumn(
            "is_early", is_early
        )

        # Every interval is merged into the runs. Early days also get a copy with a unique key, which stays unmerged.
        copy_flags = F.when(F.col("is_early"), F.lit([False, True])).otherwise(
            F.lit([False])
        )
        early_day_key = F.when(F.col("apart"), F.struct("start_ds", "known_at"))
        keyed_df = ranked_df.withColumn("apart", F.explode(copy_flags)).withColumn(
            "own_key", early_day_key
        )
        merged_df = fragments.merge_runs(keyed_df, [*SERIES_KEYS, "own_key"], totals=[])
        return merged_df.select(*SERIES_KEYS, "start_ds", "end_ds", "own_key.known_at")

    def publish(self, state_df: DataFrame) -> DataFrame:
        run_days = F.when(F.isnull("known_at"), F.datediff("end_ds", "start_ds") + 1)
        series_df = state_df.groupBy(*SERIES_KEYS).agg(
            F.max("known_at").alias("eligible_at"),
            F.count("known_at").alias("days_then"),
            F.sum(run_days).alias("data_points"),
        )
        return series_df.filter(F.col("data_points") > self.more_than)


class NextDayForecasts(DerivedTable):
    """A next-day forecast for each series whose latest days are consecutive; it is removed when a gap appears.

    The state holds only that lookback window, since a day evicted from it can never re-enter it.
    """

    def __init__(self, spark: SparkSession, location: str, model: LinearModel):
        super().__init__(
            spark, location, repr(model), f"the latest {model.features.lookback} days"
        )
        self.model = model

    def summarize(self, batch_df: DataFrame) -> DataFrame:
        return select_latest_days(
            daily_totals(batch_df).drop("n_lines"), self.model.features.lookback
        )

    def combine(self, state_df: DataFrame) -> DataFrame:
        return select_latest_days(combine_daily(state_df), self.model.features.lookback)

    def publish(self, state_df: DataFrame) -> DataFrame:
        return self.model.forecast(state_df, horizon=1).selectExpr(
            *SERIES_KEYS, "ds AS forecast_ds", "yhat"
        )


class MonthlyErrors(IncrementalTable):
    """Monthly error metrics per model, updated from batches built by :meth:`delivery`.

    A forecast and its actual can arrive in either order, so the append-only ``state`` keeps both. New rows in
    a batch are joined to the other side, and only the errors of those pairs are merged into the table.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, recipe="monthly errors")
        self.table.require_same_recipe()
        self.state = StoredTable(spark, f"{location}/state")

    @staticmethod
    def delivery(issued_df: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Union forecasts and actual sales into one table or stream. Actuals have a null ``forecast_id``."""
        predictions_df = forecasts.explode_predictions(issued_df).select(
            *SERIES_KEYS, "ds", "forecast_id", "model_name", "yhat"
        )
        return predictions_df.unionByName(
            daily_df.select(*SERIES_KEYS, "ds", "y"), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, load: Load) -> None:
        with cached(
            batch_df.dropna(subset=[*SERIES_KEYS, "ds"]).distinct()
        ) as incoming_df:
            existing_df = self._on_same_days(incoming_df).withColumn(
                "is_new", F.lit(False)
            )
            combined_df = incoming_df.withColumn("is_new", F.lit(True)).unionByName(
                existing_df
            )
            if self.state.exists():
                with cached(
                    combined_df.groupBy(*incoming_df.columns).agg(
                        F.bool_and("is_new").alias("is_new")
                    )
                ) as flagged_df:
                    self._store(flagged_df, load)
            else:
                # There is no state to deduplicate against yet, so grouping and caching again would only copy the rows.
                self._store(combined_df, load)

    def _store(self, flagged_df: DataFrame, load: Load) -> None:
        """Write the table, then the state. If the job fails in between, the table ignores the retried load."""
        # Materialize the cache first; otherwise both sides of the join would compute it concurrently.
        flagged_df.count()
        self.table.merge(self._errors_of_new_pairs(flagged_df), self._combine, load)
        self.state.append(
            self._by_day(flagged_df.filter("is_new").drop("is_new")), load, self._by_day
        )

    def _on_same_days(self, incoming_df: DataFrame) -> DataFrame:
        """Return the state rows matching the batch's series and dates. Distinct dates are few enough to collect."""
        if not self.state.exists():
            return incoming_df.limit(0)
        dates = [day for (day,) in incoming_df.select("ds").distinct().collect()]
        return (
            self.state.read()
            .filter(F.col("ds").isin(dates))
            .join(incoming_df, ["ds", *SERIES_KEYS], "left_semi")
        )

    @staticmethod
    def _by_day(df: DataFrame) -> DataFrame:
        """Range-partition by date, so that later batches can skip most files."""
        return df.repartitionByRange("ds", *SERIES_KEYS)

    @staticmethod
    def _errors_of_new_pairs(flagged_df: DataFrame) -> DataFrame:
        is_actual = F.isnull("forecast_id")
        actuals_df = flagged_df.filter(is_actual).selectExpr(
            *SERIES_KEYS, "ds", "double(y) AS y", "is_new AS is_new_actual"
        )
        pairs_df = (
            flagged_df.filter(~is_actual)
            .drop("y")
            .join(actuals_df, ["ds", *SERIES_KEYS])
            .filter("is_new OR is_new_actual")
        )
        with_month_df = pairs_df.withColumn("month_start", F.trunc("ds", "month"))
        return errors_by(with_month_df, ["model_name", "month_start"]).drop("smape")

    @staticmethod
    def _combine(errors_df: DataFrame) -> DataFrame:
        return errors_df.groupBy("model_name", "month_start").agg(
            F.sum("n_pairs").alias("n_pairs"),
            F.expr("sum(mae * n_pairs) / sum(n_pairs)").alias("mae"),
            F.expr("sqrt(sum(rmse * rmse * n_pairs) / sum(n_pairs))").alias("rmse"),
        )
