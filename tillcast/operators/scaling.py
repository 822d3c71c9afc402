"""Invertible scalers fitted on the train split only.

A fitted scaler's offset and scale are embedded in query plans as literals, so applying it needs no join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import TRAIN
from tillcast.operators.splits import filter_splits

ScalingMethod = Callable[[Column], tuple[Column, Column]]


@dataclass(frozen=True)
class Scaler:
    """A scaler fitted on ``n_rows`` rows that maps a value to ``(value - offset) / scale``, without clipping."""

    offset: float
    scale: float
    n_rows: int

    def apply(self, value: Column) -> Column:
        """Convert sales units to scaled units."""
        return (value - self.offset) / self.scale

    def invert(self, value: Column) -> Column:
        """Convert scaled units back to sales units."""
        return value * self.scale + self.offset

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``y_scaled``. Without training rows the scale is undefined and the result is empty."""
        scaled = df.withColumn("y_scaled", self.apply(F.col("y")))
        return scaled.filter(F.lit(self.n_rows > 0))


def min_max(value: Column) -> tuple[Column, Column]:
    """Return the offset and scale that map the training values to [0, 1]."""
    return F.min(value), F.max(value) - F.min(value)


def standard(value: Column) -> tuple[Column, Column]:
    """Return the offset and scale that give the training values zero mean and unit population variance."""
    return F.avg(value), F.stddev_pop(value)


def fit_scalers(
    df: DataFrame, method: ScalingMethod, columns: Sequence[str]
) -> list[Scaler]:
    """Fit one scaler per column in a single pass over the train split. Constant columns are only shifted to 0."""
    agg_exprs = []
    for name in columns:
        value = F.col(name).cast("double")
        fallback = F.array(F.coalesce(F.min(value), F.lit(0.0)), F.lit(1.0))
        agg_exprs.append(
            F.when(F.min(value) < F.max(value), F.array(*method(value))).otherwise(
                fallback
            )
        )
    n_rows, *fitted_params = (
        filter_splits(df, TRAIN).agg(F.count("*"), *agg_exprs).first()
    )
    return [Scaler(offset, scale or 1.0, n_rows) for offset, scale in fitted_params]


def fit_scaler(df: DataFrame, method: ScalingMethod) -> Scaler:
    """Fit a scaler for ``y`` on the train split."""
    return fit_scalers(df, method, ["y"])[0]


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``z``, an array of ``columns`` standardised on the train split. Without training rows the result is empty."""
    scalers = fit_scalers(df, standard, columns)
    z_scores = F.array(
        *(scaler.apply(F.col(name)) for scaler, name in zip(scalers, columns))
    )
    return df.withColumn("z", z_scores).filter(F.lit(scalers[0].n_rows > 0))
