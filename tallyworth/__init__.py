"""Customer lifetime value on Spark: from raw invoice lines to scored customers."""

from tallyworth.rules import Rules

__all__ = ["Rules"]
