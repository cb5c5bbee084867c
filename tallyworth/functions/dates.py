"""Invoice date parsing and calendar arithmetic."""

import calendar
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    date_format,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring,
    substring_index,
    timestamp_seconds,
    trim,
    trunc,
    unix_seconds,
    when,
)

# The first eight characters hold the date as month/day/yy. Years 69 and above map to the 1900s.
DATE_PREFIX_LENGTH = 8
SHORT_YEAR_DATE_PATTERN = r"\A *(\d\d?)/(\d\d?)/(\d\d) *\z"
TWO_DIGIT_YEAR_PIVOT = "69"

# Additional formats supported by date repair, and the date range that a two-digit year can represent.
LONG_YEAR_DATE_PATTERN = r"\A(\d\d?)/(\d\d?)/(\d{4})\z"
ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
SUPPORTED_DATE_RANGE = date(1969, 1, 1), date(2068, 12, 31)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def extract_date_prefix(invoicedate: Column | str) -> Column:
    """Return the unparsed date prefix of an invoice date string."""
    return substring(invoicedate, 1, DATE_PREFIX_LENGTH)


def _try_make_date(month: Column, day: Column, year: Column) -> Column:
    century = when(year < TWO_DIGIT_YEAR_PIVOT, "20").otherwise("19")
    return concat(century, year, lit("-"), month, lit("-"), day).try_cast("date")


def parse_date_prefix(invoicedate: Column | str) -> Column:
    """Parse the date prefix, returning null unless the entire prefix is a valid month/day/yy date.

    ``to_date`` would map every two-digit year to the 2000s, and depends on the session's parser policy.
    Nearly all dates are zero-padded and are sliced by position. The cast rejects non-digits except at the
    end of the day field, which is checked explicitly. Only the remaining values fall back to the regex.
    """

    def substring_at(position: int, length: int = 1) -> Column:
        return substring(invoicedate, position, length)

    is_padded = (
        (substring_at(3) == "/")
        & (substring_at(6) == "/")
        & substring_at(5).between("0", "9")
    )
    prefix = extract_date_prefix(invoicedate)
    parts = [
        regexp_extract(prefix, SHORT_YEAR_DATE_PATTERN, group) for group in (1, 2, 3)
    ]
    return coalesce(
        when(
            is_padded,
            _try_make_date(substring_at(1, 2), substring_at(4, 2), substring_at(7, 2)),
        ),
        _try_make_date(*parts),
    )


def _first_token(invoicedate: Column | str) -> Column:
    return substring_index(trim(invoicedate), " ", 1)


def parse_multi_format_date(invoicedate: Column | str) -> Column:
    """Parse the entire first token as month/day/yy, month/day/yyyy or yyyy-mm-dd, returning null on failure."""
    token = _first_token(invoicedate)
    iso_string = when(token.rlike(ISO_DATE_PATTERN), token).when(
        token.rlike(LONG_YEAR_DATE_PATTERN),
        regexp_replace(token, LONG_YEAR_DATE_PATTERN, "$3-$1-$2"),
    )
    long_year_date = iso_string.try_cast("date")
    return coalesce(
        when(token.rlike(SHORT_YEAR_DATE_PATTERN), parse_date_prefix(token)),
        when(long_year_date.between(*SUPPORTED_DATE_RANGE), long_year_date),
    )


def normalize_invoice_date(invoicedate: Column | str, parsed_date: Column) -> Column:
    """Replace the first token of the invoice date with ``parsed_date`` formatted as MM/dd/yy."""
    suffix = substr(trim(invoicedate), F.length(_first_token(invoicedate)) + 1)
    return concat(date_format(parsed_date, "MM/dd/yy"), suffix)


def with_order_date(df: DataFrame, source_col: str) -> DataFrame:
    """Add ``order_date``, parsed once per row from ``source_col`` (an invoice date or its date prefix).

    Exploding a one-element array acts as an optimizer barrier. Without it, Catalyst inlines the parsing into
    every downstream date filter and pushes it below aggregations, where it runs for each invoice line.
    """
    return df.withColumn("order_date", explode(array(parse_date_prefix(source_col))))


def days_between(start: Column | str | date, end: Column | str | date) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    start, end = (lit(day) if isinstance(day, date) else day for day in (start, end))
    return datediff(end, start).cast("long")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def subtract_months(base_date: date, months: int) -> date:
    """Subtract months from a date, clamping to the last day of the target month."""
    year, month = divmod(base_date.year * 12 + base_date.month - 1 - months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
