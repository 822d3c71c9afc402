"""A stored table of lag features, updated incrementally from late-arriving sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.columns import FRAGMENT_KEYS, MONEY_TYPE, SERIES_KEYS
from tillcast.operators.daily import daily_totals, day_ordered_window
from tillcast.operators.features import FeatureSet, add_features
from tillcast.operators.fragments import label_runs
from tillcast.session import cached
from tillcast.sources import tables
from tillcast.sources.stored_table import Load, StoredTable, month_partition

_KEY = (*SERIES_KEYS, "ds")

# Feature differences below this threshold are treated as rounding error, not as changes.
_TOLERANCE = 1e-6


class FeatureTable:
    """Stores ``y`` and its lags and rolling means per series and date, computed within runs of consecutive days."""

    def __init__(
        self, spark: SparkSession, location: str, features: FeatureSet = FeatureSet()
    ):
        self.table = StoredTable(
            spark, location, month_partition(), recipe=repr(features)
        )
        self.table.require_same_recipe()
        self.features = features
        self.values = ["y", *features.history_names]

    def apply(self, sales: DataFrame, load: Load) -> DataFrame:
        """Merge raw sales into the table and return the ``inserted`` or ``updated`` rows with their new values."""
        if self.table.has_applied(load):
            return self.no_changes()
        increments = daily_totals(sales).select(
            *_KEY, F.col("y").cast(MONEY_TYPE).alias("added")
        )
        if not self.table.exists():
            features_df = self._with_features(
                increments.withColumnRenamed("added", "y")
            )
            self.table.replace(features_df.select(*_KEY, *self.values), load=load)
            return self._labelled(self.table.read(), "inserted")
        with cached(increments):
            changes = tables.write_table(
                self._changes(increments), f"{self.table.location}/changes"
            )
        self.table.upsert(changes.drop("action"), _KEY, load)
        return changes

    def no_changes(self) -> DataFrame:
        """Return an empty DataFrame with the output schema of :meth:`apply`."""
        return self._labelled(self.table.read([]), "updated")

    def _labelled(self, df: DataFrame, action: Column | str) -> DataFrame:
        return df.select(*_KEY, F.lit(action).alias("action"), *self.values)

    def _with_features(self, daily: DataFrame) -> DataFrame:
        return add_features(label_runs(daily), self.features, FRAGMENT_KEYS)

    def _changes(self, increments: DataFrame) -> DataFrame:
        """Recompute features only around the dates in ``increments`` and return the changed rows.

        A changed day affects the ``lookback`` days after it, and those depend on nothing earlier than the
        ``lookback`` days before it. Only the month partitions covering these days are read. Stored and incoming rows
        are unioned rather than joined, so matching them shares one shuffle by series with all window functions.
        """
        lookback = self.features.lookback
        first_month, last_month = (
            F.trunc(F.date_add("ds", offset), "month")
            for offset in (-lookback, lookback)
        )
        months = increments.select(
            F.explode(
                F.sequence(first_month, last_month, F.expr("interval 1 month"))
            ).alias("ds")
        )
        stored = self.table.read(self.table.partitions_of(months)).select(
            *_KEY, F.struct(*self.values).alias("old")
        )
        unioned = stored.unionByName(increments, allowMissingColumns=True).repartition(
            *SERIES_KEYS
        )
        merged = unioned.groupBy(*_KEY).agg(
            F.max("old").alias("old"), F.max("added").alias("added")
        )

        nearby_rows = _rows_near_changes(merged, lookback)
        y = (F.coalesce("old.y", F.lit(0)) + F.coalesce("added", F.lit(0))).cast(
            MONEY_TYPE
        )
        last_changed_ds = F.max(F.when(F.isnotnull("added"), F.col("ds"))).over(
            day_ordered_window(FRAGMENT_KEYS)
        )
        recomputed = self._with_features(nearby_rows.withColumn("y", y)).withColumn(
            "last_touched", last_changed_ds
        )

        is_new = F.isnull("old")
        max_diff = F.greatest(
            *(F.abs(F.col(name) - F.col(f"old.{name}")) for name in self.values)
        )
        changed = recomputed.filter(
            (F.datediff("ds", "last_touched") <= lookback)
            & (is_new | (max_diff >= _TOLERANCE))
        )
        return self._labelled(changed, F.when(is_new, "inserted").otherwise("updated"))


def _rows_near_changes(daily: DataFrame, max_days: int) -> DataFrame:
    """Keep rows at most ``max_days`` days before or after a row of the same series with a non-null ``added``."""
    marked = daily.withColumn("added_ds", F.when(F.isnotnull("added"), F.col("ds")))
    days_since = F.datediff("ds", F.max("added_ds").over(day_ordered_window()))
    days_until = F.datediff(
        F.expr("lead(added_ds) IGNORE NULLS").over(day_ordered_window()), "ds"
    )
    return (
        marked.withColumn("distance", F.least(days_since, days_until))
        .filter(F.col("distance") <= max_days)
        .select(daily.columns)
    )
