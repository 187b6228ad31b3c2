"""Find the registered name that a misspelt one means.

Names match if at most two characters must be inserted, deleted or replaced. Two such names become equal
when up to two characters are left out of each, so names meet in an equi-join on what is left, and only those
that meet are compared in full. The join neither misses a match nor pairs names that merely share a common part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST = 2  # the deletions below are made for this distance


def _shorter(name: Column) -> Column:
    """A name and everything that is left of it without one of its characters."""
    one_less = F.transform(F.sequence(F.lit(1), F.greatest(F.length(name), F.lit(1))), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), one_less))


def _left_overs(names: DataFrame, name: str) -> DataFrame:
    """``name`` with a hash of everything that is left of it without up to two characters."""
    left = F.flatten(F.transform(_shorter(F.col(name)), _shorter))
    return names.select(name, F.explode(F.array_distinct(F.transform(left, lambda part: F.xxhash64(part)))).alias("left_over"))


def resolve_names(asked: DataFrame, register: DataFrame, name: str = "area_name") -> DataFrame:
    """For every different ``name`` in ``asked``: ``matched_name``, ``distance`` and ``n_nearest``.

    A registered name matches itself. Others are compared without outer spaces and in lower case. ``n_nearest`` is the number
    of registered names at the least distance; if there are several, none is chosen. No name within two changes
    gives a null distance and 0.
    """
    plain = F.lower(F.trim(name))
    known = register.select(name).where(F.col(name).isNotNull()).distinct()
    unknown = asked.select(name).distinct().join(known, name, "left_anti")
    known_plain, unknown_plain = known.withColumn("known", plain), unknown.withColumn("unknown", plain)
    pairs = _left_overs(unknown_plain.select("unknown").distinct(), "unknown").join(
        _left_overs(known_plain.select("known").distinct(), "known"), "left_over").select("unknown", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("unknown", "known", MOST)).where("distance >= 0")
    by_distance = near.join(known_plain, "known").groupBy("unknown", "distance").agg(
        F.count(F.lit(1)).alias("n"), F.min(name).alias("nearest"))
    best = by_distance.groupBy("unknown").agg(F.min(F.struct("distance", "n", "nearest")).alias("best"))
    found = unknown_plain.join(best, "unknown", "left").select(
        name, F.when(F.col("best.n") == 1, F.col("best.nearest")).alias("matched_name"), F.col("best.distance").alias("distance"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_nearest"))
    exact = asked.select(name).distinct().join(known, name, "left_semi")
    return found.unionByName(exact.select(name, F.col(name).alias("matched_name"), F.lit(0).alias("distance"), F.lit(1).cast("long").alias("n_nearest")))


def resolve_requests(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """The registered area that each request means, one row per request."""
    names = resolve_names(requests, areas)
    same = F.col("r.area_name").eqNullSafe(F.col("n.area_name"))
    return requests.alias("r").join(names.alias("n"), same, "left").select(
        "request_id", F.col("r.area_name").alias("requested_name"), "matched_name", "distance", "n_nearest")
