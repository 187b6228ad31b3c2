"""The number rule: how published value text becomes a number.

A value is a number when, after trimming spaces, it is an optional sign, digits
with an optional fraction, and an optional exponent. Everything else (null, the
empty string, numbers too large for a double, markers such as ``..``, ``n/a``, ``NaN``, ``inf`` and comma-grouped
text such as ``12,345.6``) is missing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent; matched on trimmed text.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: Column | str) -> Column:
    """True when the text is a number by the number rule, false otherwise (also for null)."""
    return parse_number(text).isNotNull()


def parse_number(text: Column | str) -> Column:
    """The text read as a double by the number rule; null when it is missing."""
    t = F.trim(_col(text))
    number = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)
