"""Shared text helpers: what a word is, empty texts, and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, or the empty string for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def word_count(column: str | Column = "text") -> Column:
    """Number of words of a text (null: 0)."""
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from."""
    key = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % folds == fold
