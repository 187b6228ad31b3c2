"""Number the rows of very large groups in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpointed


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``place``: from 0 on, without gaps, among the rows of the same ``group`` (never null).

    Rows are sorted in ranges, so a group may span any number of tasks. The ranges are stored before
    they are counted, so a lost executor can't change an order in which rows tie.
    """
    ordered = checkpointed(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    ordered = ordered.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row_no"))
    parts = ordered.groupBy(group, "range").agg(F.min("row_no").alias("first"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")
    return (ordered.join(parts.select(group, "range", shift.alias("shift")), [group, "range"])
            .withColumn("place", F.col("row_no") + F.col("shift")).select(*rows.columns, "place"))
