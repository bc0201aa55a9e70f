"""Expressions and validation helpers for numeric columns and parameters."""

import math
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, sqrt, when

MAX_DOUBLE = sys.float_info.max

# Doubles of this magnitude are 1/1024 apart, so adding and subtracting it rounds to that precision.
_ROUNDING_OFFSET = 1.5 * 2**42


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so a range check is enough and can be pushed down to the
    Parquet scan.
    """
    column = col(value) if isinstance(value, str) else value
    return column.between(-MAX_DOUBLE, MAX_DOUBLE)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    column = col(value) if isinstance(value, str) else value
    return when(is_finite(column), column)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; return true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def euclidean_distance(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """Return the Euclidean distance between two points given as one column per dimension."""
    diffs = [a - b for a, b in zip(left, right, strict=True)]
    return sqrt(reduce(operator.add, [diff * diff for diff in diffs]))


def double_sql(value: float) -> str:
    """Format a finite number as a Spark SQL double literal that round-trips exactly."""
    return f"{float(value)!r}D"


def stable_mean_sql(col_name: str) -> str:
    """Return SQL for a numerically stable mean whose last digit rarely depends on row order.

    Each value is split into a multiple of 1/1024, which sums exactly, and a remainder whose
    rounding errors are negligible in the total.
    """
    rounded_sql = f"(`{col_name}` + {double_sql(_ROUNDING_OFFSET)} - {double_sql(_ROUNDING_OFFSET)})"
    return f"(sum({rounded_sql}) + sum(`{col_name}` - {rounded_sql})) / count(`{col_name}`)"


def require_finite_variance(
    features: Iterable[str], variances: Iterable[float]
) -> None:
    """Raise ``OverflowError`` listing any features whose variance is not finite."""
    if overflowed := [
        name for name, value in zip(features, variances) if not math.isfinite(value)
    ]:
        raise OverflowError(
            f"the variance of {', '.join(overflowed)} overflows; gate out its extremes"
        )


def require_integer(name: str, value: int, minimum: int = 1) -> None:
    """Raise ``ValueError`` unless ``value`` is an integer of at least ``minimum``."""
    if isinstance(value, bool) or not isinstance(value, int) or value < minimum:
        raise ValueError(
            f"{name} must be an integer of at least {minimum}, got {value!r}"
        )
