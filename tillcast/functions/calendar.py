"""Calendar expressions: weekday flags, Fourier seasonality and late-arrival detection."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_FLAGS = tuple(f"dow_{day}" for day in range(1, 7))


def weekday_flags(ds: Column) -> dict[str, Column]:
    """Return 0/1 indicators for Tuesday (``dow_1``) to Sunday (``dow_6``). Monday is the reference category."""
    weekday = F.weekday(ds)
    return {
        name: (weekday == day).cast("int")
        for day, name in enumerate(WEEKDAY_FLAGS, start=1)
    }


def fourier_terms(day_col: str, period: float, order: int) -> list[str]:
    """Return sine and cosine SQL expressions for each harmonic of ``period`` days, at the day number in ``day_col``."""
    angular_frequencies = [
        2 * math.pi * harmonic / period for harmonic in range(1, order + 1)
    ]
    return [
        f"{trig_fn}({day_col} * {frequency!r}D)"
        for frequency in angular_frequencies
        for trig_fn in ("sin", "cos")
    ]


def day_number(ds: Column) -> Column:
    """Return days since 1970-01-01 as a double. Nulls become 0 so the many derived terms need no null checks."""
    return F.coalesce(F.unix_date(ds), F.lit(0)).cast("double")


def month_number(ds: Column) -> Column:
    """Return the calendar month as a ``yyyyMM`` integer, e.g. 202407."""
    return F.year(ds) * 100 + F.month(ds)


def is_late(sold_at: Column, loaded_at: Column) -> Column:
    """Return whether a sale missed its nightly load, i.e. was loaded more than one calendar day after the sale date."""
    return F.datediff(loaded_at.cast("date"), sold_at.cast("date")) > 1
