"""Lag, rolling-mean and weekday features for the linear models.

Features never use the current or a future row's value. Lags and rolling means with insufficient history
default to 0 (no partial means), and these warm-up rows are kept.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEYS
from tillcast.functions.calendar import WEEKDAY_FLAGS, weekday_flags
from tillcast.operators.daily import day_ordered_window
from tillcast.operators.ordering import build_overlapping_blocks, pooled_order


@dataclass(frozen=True)
class FeatureSet:
    """Lag offsets (``lags``) and rolling-mean window sizes (``means``), in rows."""

    lags: tuple[int, ...] = (1, 7, 14)
    means: tuple[int, ...] = (7, 14)

    def __post_init__(self):
        if min((*self.lags, *self.means), default=0) < 1:
            raise ValueError(
                f"Features need at least one lag or mean, all of them positive: {self}"
            )
        if len(set(self.history_names)) < len(self.history_names):
            raise ValueError(f"No lag or mean may be given twice: {self}")

    @classmethod
    def union(cls, feature_sets: Collection["FeatureSet"]) -> "FeatureSet":
        """Return the union of the lags and rolling means in ``feature_sets``."""
        lags = {k for fs in feature_sets for k in fs.lags}
        means = {k for fs in feature_sets for k in fs.means}
        return cls(tuple(sorted(lags)), tuple(sorted(means)))

    @classmethod
    def named(cls, names: Collection[str]) -> "FeatureSet":
        """Build a feature set by parsing lags and rolling means from feature names."""

        def parse_sizes(prefix: str) -> tuple[int, ...]:
            return tuple(
                sorted(
                    int(name.removeprefix(prefix))
                    for name in names
                    if name.startswith(prefix)
                )
            )

        return cls(parse_sizes("lag_"), parse_sizes("roll_mean_"))

    @property
    def history_names(self) -> list[str]:
        """Names of the lag and rolling-mean features."""
        return [f"lag_{k}" for k in self.lags] + [f"roll_mean_{k}" for k in self.means]

    @property
    def names(self) -> list[str]:
        """Names of all features, in the order the models use."""
        return [*self.history_names, *WEEKDAY_FLAGS]

    @property
    def lookback(self) -> int:
        """Number of preceding rows the features depend on."""
        return max((*self.lags, *self.means))

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Return the feature expressions over an ordered window, keyed by name."""
        y, zero = F.col("y").cast("double"), F.lit(0.0)
        feature_cols = [F.coalesce(F.lag(y, k).over(window), zero) for k in self.lags]
        for k in self.means:
            frame = window.rowsBetween(-k, -1)
            feature_cols.append(
                F.when(F.count(y).over(frame) == k, F.sum(y).over(frame) / k).otherwise(
                    zero
                )
            )
        return dict(zip(self.history_names, feature_cols)) | weekday_flags(F.col("ds"))

    def after(self, history: Column, ds: Column) -> dict[str, Column]:
        """Return the features for ``ds`` from an array of at least ``lookback`` values ending the day before."""
        lagged = [F.element_at(history, -k) for k in range(1, self.lookback + 1)]
        feature_cols = [lagged[k - 1] for k in self.lags] + [
            sum(lagged[1:k], lagged[0]) / k for k in self.means
        ]
        return dict(zip(self.history_names, feature_cols)) | weekday_flags(ds)


def add_features(
    df: DataFrame, features: FeatureSet = FeatureSet(), keys: Sequence[str] = FILE_KEYS
) -> DataFrame:
    """Add feature columns over a window partitioned by ``keys``, so values never leak across series."""
    return df.withColumns(features.over(day_ordered_window(keys)))


def add_pooled_features(
    df: DataFrame, features: FeatureSet = FeatureSet()
) -> DataFrame:
    """Add ``pos`` and feature columns over each split's pooled sequence, where lags cross file boundaries."""
    blocks = build_overlapping_blocks(pooled_order(df), before=features.lookback)
    features_df = blocks.withColumns(
        features.over(Window.partitionBy("block", "split").orderBy("pos"))
    )
    return features_df.filter("is_own").drop("block", "is_own")
