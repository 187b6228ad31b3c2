"""The CSV grammar of the wide layout, as Spark regular-expression columns.

A line is comma separated. A field is either unquoted text without commas or
double quotes, or text enclosed in double quotes in which a doubled quote stands
for one quote and commas are literal. Nothing is trimmed. A line with an unclosed
quote does not parse. The patterns are possessive, so matching is linear in the
line length and never backtracks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: a quoted field with doubled inner quotes, or unquoted text without , or ".
FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|[^,"]*+)'


def line_pattern(n_fields: int) -> str:
    """Regular expression that matches a whole line of exactly ``n_fields`` fields."""
    return r"^" + FIELD_PATTERN + r"(?:," + FIELD_PATTERN + r"){" + str(n_fields - 1) + r"}\z"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return, if there is one."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def has_fields(line: Column, n_fields: int) -> Column:
    """True when the line parses to exactly ``n_fields`` well-formed fields."""
    return F.coalesce(line.rlike(line_pattern(n_fields)), F.lit(False))


def raw_fields(line: Column) -> Column:
    """All fields of a well-formed line, still with their enclosing quotes.

    A comma is put in front of the line so that every field match starts with a
    separator and is never empty; an empty match would make the scan skip a field.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit("," + "(" + FIELD_PATTERN + ")"), 1)


def unquote(field: Column) -> Column:
    """Field text without enclosing quotes, with doubled quotes made single."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(df: DataFrame, line: str, n_fields: int, keep: list[str], prefix: str = "f") -> DataFrame:
    """``keep`` plus ``n_fields`` columns ``f0 .. f{n-1}`` holding the unquoted field texts.

    The field array is extracted once per line in its own projection; the
    optimizer keeps it there because the regular expression is too costly to
    inline into each of the field columns that read it.
    """
    arr = df.select(*keep, raw_fields(F.col(line)).alias("_fields"))
    return arr.select(*keep, *[unquote(F.get(F.col("_fields"), i)).alias(f"{prefix}{i}") for i in range(n_fields)])
