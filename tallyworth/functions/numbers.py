"""Numeric column helpers."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)


def column(name_or_column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(name_or_column) if isinstance(name_or_column, str) else name_or_column


def is_finite(*names: str) -> Column:
    """Return true if none of the columns is null, NaN or infinite. The result is never null.

    ``x * 0`` is zero only for finite ``x``. With many columns this generates far less code than comparisons.
    """
    return expr(" + ".join(f"double(`{name}`) * 0" for name in names)).eqNullSafe(0)


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(name), col(name))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to the range [``lower``, ``upper``]."""
    return least(greatest(column(value), lit(lower)), lit(upper))


def trunc_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide using exact integer arithmetic, truncating towards zero."""
    return call_function("div", numerator, lit(denominator))


def ceil_div(numerator: Column, denominator: Column | int) -> Column:
    """Divide non-negative values using exact integer arithmetic, rounding up."""
    return trunc_div(numerator + denominator - 1, denominator)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1).

    Unlike ``rand``, a row's value is stable across runs and task retries.
    """
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52
