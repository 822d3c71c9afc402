"""Arithmetic on doubles and arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**22 exceeds the number of days between the years 1 and 9999.
_CALENDAR_BITS = 22


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def count_at_most(
    sorted_array: Column, value: Column, bits: int = _CALENDAR_BITS
) -> Column:
    """Count elements <= ``value`` by binary search. The array must be ascending and shorter than ``2**bits``."""

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    steps = F.expr(
        f"array({', '.join(str(1 << bit) for bit in reversed(range(bits)))})"
    )
    return F.aggregate(steps, F.lit(0), advance)


def weighted_sum(weights: str, terms: Sequence[str]) -> Column:
    """Compute the dot product of the SQL expressions ``terms`` and the array column ``weights``.

    The sum is unrolled because Spark's code generation does not support higher-order functions.
    """
    return F.expr(
        " + ".join(
            f"get({weights}, {index}) * {term}" for index, term in enumerate(terms)
        )
    )


def rounded_array(terms: Sequence[str], decimals: int) -> Column:
    """Build an array of small-magnitude SQL ``terms`` rounded to ``decimals`` places, avoiding decimal conversion."""
    return F.expr(
        f"array({', '.join(f'floor({term} * 1e{decimals} + 0.5D) / 1e{decimals}' for term in terms)})"
    )
