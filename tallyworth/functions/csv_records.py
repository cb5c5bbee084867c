"""Validation and parsing of CSV lines from the invoice dump (RFC 4180).

Spark's CSV reader repairs stray quotes, accepts whitespace around numbers and does not report why a record
is corrupt. Records are therefore validated with a regex, and Spark parses only the valid ones.
"""

from pyspark.sql import Column
from pyspark.sql.functions import from_csv, lit, regexp_extract, replace, when

from tallyworth.sources.schemas import INVOICE_LINES

# Atomic groups give linear matching time and constant stack depth, regardless of field length.
_FIELD = r'(?>(?:"[^"\r\n]*")++|[^",\r\n]*)'
_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# Up to 18 digits always fit into 64 bits.
_SHORT_INTEGER = r"[+-]?\d{1,18}"

# The reader drops the charToEscapeQuoteEscaping character (NUL by default). Use CR, which no valid record contains.
_READER_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\r", "mode": "FAILFAST"}


def _numeric_field_pattern(number_pattern: str) -> str:
    """Build a regex for a numeric field that may be empty and may be quoted."""
    return f'(?>{number_pattern}|"(?:{number_pattern})?"|)'


def _record_pattern(**field_patterns: str) -> str:
    return (
        r"\A"
        + ",".join(field_patterns.get(name, _FIELD) for name in INVOICE_LINES.names)
        + r"\z"
    )


def get_record_error(line: Column) -> Column:
    """Return the line's validation error ('fields', 'quantity' or 'unitprice'), or null if it is valid.

    Nearly all lines pass a single regex match. Only the rest go through the individual checks.
    """
    price_pattern = _numeric_field_pattern(_DECIMAL)
    passes_fast_check = line.rlike(
        _record_pattern(
            quantity=_numeric_field_pattern(_SHORT_INTEGER), unitprice=price_pattern
        )
    )
    quantity_pattern = _record_pattern(quantity=f"({_numeric_field_pattern(_INTEGER)})")
    digits = replace(regexp_extract(line, quantity_pattern, 1), lit('"'))
    overflows_long = (digits != "") & digits.try_cast("long").isNull()
    return (
        when(passes_fast_check, lit(None).cast("string"))
        .when(~line.rlike(_record_pattern()), "fields")
        .when(~line.rlike(quantity_pattern) | overflows_long, "quantity")
        .when(~line.rlike(_record_pattern(unitprice=price_pattern)), "unitprice")
    )


def parse_invoice_line(line: Column) -> Column:
    """Parse a valid record into a struct of typed invoice columns. Empty fields, quoted or not, become null."""
    return from_csv(line, INVOICE_LINES.simpleString(), _READER_OPTIONS)
