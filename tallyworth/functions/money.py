"""Exact money arithmetic.

Floating-point sums depend on row order, so a day that nets to zero may come out as 1e-12 and be counted
as a purchase. To avoid this, line totals are decimals, order values are integer cents, and amounts are
converted to doubles only when published.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

from tallyworth.functions.numbers import column, trunc_div

LINE_AMOUNT_TYPE = "decimal(38,6)"

# Lines below this many cents are summed as 64-bit integers, which fits trillions of typical lines without overflow.
_FAST_PATH_CENTS_LIMIT = 1e7


def _exact_value(price: Column, quantity: Column) -> Column:
    """Multiply the price, rounded to six decimals, by the quantity. NaN and infinite prices yield null."""
    return price.try_cast(LINE_AMOUNT_TYPE) * quantity


def _fast_path_cents(price: Column, quantity: Column) -> tuple[Column, Column]:
    """Return a line's fast-path flag (whole-cent price, value within the limit) and its value in cents."""
    price_cents = rint(price * 100)
    cents = price_cents * quantity
    return (price_cents / 100 == price) & (
        F.abs(cents) < _FAST_PATH_CENTS_LIMIT
    ), cents.cast("long")


def line_value() -> Column:
    """Return the double nearest to an invoice line's exact value, or null if price or quantity is missing."""
    price = col("unitprice")
    quantity = col("quantity")
    is_fast_path, cents = _fast_path_cents(price, quantity)
    return when(is_fast_path, from_cents(cents)).otherwise(
        _exact_value(price, quantity).cast("double")
    )


def sum_line_values(quantity: Column | str = "quantity") -> Column:
    """Sum unit price times ``quantity`` as an exact decimal, returning null if no line has a value.

    Typical lines are summed as integer cents, which is much faster than casting each to decimal. Only
    fractional cents and very large amounts use decimal arithmetic. The two sums are combined once per group.
    """
    price = col("unitprice")
    quantity = column(quantity)
    is_fast_path, cents = _fast_path_cents(price, quantity)
    fast_path_sum = (F.sum(when(is_fast_path, cents)) * lit(Decimal("0.01"))).cast(
        LINE_AMOUNT_TYPE
    )
    fallback_sum = F.sum(when(~is_fast_path, _exact_value(price, quantity)))
    return coalesce(fallback_sum + fast_path_sum, fallback_sum, fast_path_sum)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def round_to_cents(amount: Column | str) -> Column:
    """Round an exact decimal amount to cents, with ties rounded away from zero."""
    return F.round(amount, 2)


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount))


def to_cents(amount: Column | str) -> Column:
    """Convert a double amount with no fractional cents to integer cents."""
    return rint(column(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to the nearest double amount."""
    return column(cents) / 100


def rounded_mean(hundredths: Column | str, count: Column) -> Column:
    """Compute a mean, rounded to two decimals, from a sum of cents (or other hundredths) and a positive count.

    Uses integer division so that exact ties such as 2.01 / 2 round away from zero.
    """
    amount = column(hundredths)
    return from_cents(
        trunc_div(2 * amount + when(amount < 0, -count).otherwise(count), 2 * count)
    )
