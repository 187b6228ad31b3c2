"""The wide CSV layout of bulk releases.

Each data line has 40 fields: a row number, the values of 36 consecutive years
(1972 .. 2007 by default), then the area name, the series code and the series
name. Line 1 of every file is a header.

Bulk files arrive either as files (``read_wide_csv``) or as a table of text
lines (``file_name, line_no, line``), as a line-oriented landing zone stores
them. The line form is parsed with the regular-expression grammar of
``panelcast.functions.csv_fields``, entirely in JVM expressions: every line is
checked for exactly 40 well-formed fields, and lines that fail go to quarantine
with their file and line number instead of shifting or cutting fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import csv_fields
from panelcast.functions.numbers import parse_number
from panelcast.operators.panel import unpivot_periods
from panelcast.session import broadcast_if_small

N_FIELDS = 40
FIRST_PERIOD = 1972
N_PERIODS = 36
AREA_FIELD, CODE_FIELD, NAME_FIELD = 37, 38, 39


def wide_schema(n_periods: int = N_PERIODS) -> T.StructType:
    """All-string schema of a wide file: ``f0 .. f{n+3}``."""
    return T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(n_periods + 4)])


def period_columns(first_period: int = FIRST_PERIOD, n_periods: int = N_PERIODS) -> dict[str, int]:
    """Field columns of the value cells and the period each one holds."""
    return {f"f{i}": first_period + i - 1 for i in range(1, n_periods + 1)}


def raw_lines(reader_df: DataFrame) -> DataFrame:
    """Text-source rows with the file facts needed to number lines: ``_path, file_name, _start, line``."""
    return reader_df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame, max_broadcast_splits: int = 1_000_000) -> DataFrame:
    """Exact 1-based line numbers within each file: ``file_name, line_no, line``.

    ``raw`` holds ``_path, file_name, _start, line`` as read by the text source,
    in parallel splits. Lines are counted per split (one small row per split), a
    running sum over each file's splits gives every split its first line number,
    and the position within a split comes from a row id that increases in
    reading order.
    """
    with_id = raw.withColumn("_id", F.monotonically_increasing_id())
    splits = with_id.groupBy("_path", "_start").agg(F.count("*").alias("_n"), F.min("_id").alias("_first_id"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_start", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = with_id.join(broadcast_if_small(offsets, max_broadcast_splits), ["_path", "_start"])
    line_no = F.col("_before") + (F.col("_id") - F.col("_first_id")) + 1
    return numbered.select("file_name", line_no.cast("int").alias("line_no"), "line")


def read_wide_files(spark: SparkSession, path: str) -> DataFrame:
    """Bulk CSV files under ``path`` as numbered lines ``file_name, line_no, line``.

    Files are read line by line in parallel splits, however large they are, and
    every line keeps its exact number within its file (``number_lines``). Only
    line feeds end lines, so carriage returns stay in the text as written. The
    text is scanned twice: once to count lines per split, once for the lines.
    """
    return number_lines(raw_lines(spark.read.option("lineSep", "\n").text(path)))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header, with one trailing carriage return removed."""
    return lines.filter(F.col("line_no") > 1).select(
        "file_name", "line_no", csv_fields.strip_carriage_return(F.col("line")).alias("line")
    )


def flag_lines(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Adds ``valid``: the line parses to exactly ``n_fields`` well-formed fields."""
    return lines.withColumn("valid", csv_fields.has_fields(F.col("line"), n_fields))


def quarantine(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Data lines that are not ``n_fields`` well-formed fields: ``file_name, line_no, line``."""
    return flag_lines(data_lines(lines), n_fields).filter(~F.col("valid")).select("file_name", "line_no", "line")


def fields(lines: DataFrame, n_fields: int = N_FIELDS) -> DataFrame:
    """Every valid data line split into ``f0 .. f{n-1}``, repeats included."""
    valid = flag_lines(data_lines(lines), n_fields).filter(F.col("valid"))
    return csv_fields.split_fields(valid, "line", n_fields, ["file_name", "line_no"])


def unpivot_fields(wide: DataFrame, first_period: int = FIRST_PERIOD, n_periods: int = N_PERIODS,
                   id_cols: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per parsed line and year cell, the cell text kept as ``raw_value``."""
    a, c, n = (f"f{n_periods + 1}", f"f{n_periods + 2}", f"f{n_periods + 3}")
    named = wide.withColumnRenamed(a, "area_name").withColumnRenamed(c, "series_code") \
        .withColumnRenamed(n, "series_name")
    long = unpivot_periods(named, [*id_cols, "area_name", "series_code", "series_name"],
                           period_columns(first_period, n_periods))
    return long.select(*id_cols, "period", "area_name", "series_code", "series_name", "raw_value")


def distinct_valid_lines(valid: DataFrame) -> DataFrame:
    """Valid lines with identical text reduced to one: the first by file and line number.

    The grouped minimum combines on the map side, so a line repeated very often
    is reduced before it is shuffled.
    """
    first = valid.groupBy("line").agg(F.min(F.struct("file_name", "line_no")).alias("_first"))
    return first.select(F.col("_first.file_name").alias("file_name"), F.col("_first.line_no").alias("line_no"), "line")


def panel_from_valid_lines(valid: DataFrame, first_period: int = FIRST_PERIOD, n_periods: int = N_PERIODS,
                           keep_source: bool = False) -> DataFrame:
    """The long panel of valid data lines (``file_name, line_no, line``), one row per distinct line and year."""
    return panel_from_distinct_lines(distinct_valid_lines(valid), first_period, n_periods, keep_source)


def panel_from_distinct_lines(distinct: DataFrame, first_period: int = FIRST_PERIOD, n_periods: int = N_PERIODS,
                              keep_source: bool = False) -> DataFrame:
    """The long panel of valid data lines that differ in text, one row per line and year."""
    parsed = csv_fields.split_fields(distinct, "line", n_periods + 4, ["file_name", "line_no"])
    long = unpivot_fields(parsed, first_period, n_periods)
    src = ["file_name", "line_no"] if keep_source else []
    return long.select(
        *src, "area_name", "series_code", "series_name", "period", parse_number("raw_value").alias("value")
    )


def long_panel(lines: DataFrame, first_period: int = FIRST_PERIOD, n_periods: int = N_PERIODS,
               keep_source: bool = False) -> DataFrame:
    """The long panel of a set of bulk lines: 36 rows per distinct valid line, blanks kept as null.

    ``lines`` holds ``file_name, line_no, line`` including each file's header.
    Columns ``area_name, series_code, series_name, period, value`` (plus
    ``file_name, line_no`` with ``keep_source``). Values follow the number rule.
    """
    valid = flag_lines(data_lines(lines), n_periods + 4).filter(F.col("valid"))
    return panel_from_valid_lines(valid.drop("valid"), first_period, n_periods, keep_source)


def read_wide_csv(spark: SparkSession, path: str, n_periods: int = N_PERIODS, header: bool = True) -> DataFrame:
    """Read wide CSV files into all-string fields ``f0 .. f{n+3}``.

    Quoted fields may hold commas, and doubled quotes stand for one quote. Blank
    cells read as empty strings (no text is taken as null), so blanks and markers
    can be told apart later.
    """
    return (
        spark.read.schema(wide_schema(n_periods))
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_wide_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read wide CSV written by ``write_wide_csv`` with its typed schema; blank cells are null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_wide_csv(wide: DataFrame, path: str) -> None:
    """Write a wide table as CSV with a header line; fields with commas or quotes are quoted.

    Inner quotes are doubled and spaces around values are kept, so names
    round-trip exactly. A rerun replaces the earlier output.
    """
    (
        wide.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
