"""Best-fit packing of pieces into sequences, after a dominance reduction.

Lengths are integers up to the capacity, so the number of pieces of each length describes
the whole instance, whatever its size. The plan is made from these counts:

1. Reduction. Some small sets of pieces are at least as good a filling of a sequence as
   any other filling with the same longest piece, so some best packing contains them.
   They are fixed for good and leave the instance.
2. Best fit. The remaining lengths, longest first, each go to the fullest sequence with room.

Pieces are then numbered within their length and look up their place in the plan. A length
that many pieces share is numbered in separate buckets, never in one task.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpointed

# A filling: how many sequences have it, and its (length, pieces of that length) in order.
Filling = tuple[int, list[tuple[int, int]]]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Fix fillings that dominate all others; ``counts`` keeps what remains.

    With a as the piece under view and b the longest that fits beside it: {a} is fixed if
    nothing fits beside it; {a, b} if both fill the sequence exactly, if no two others fit
    beside a, or if at most two others fit and no such two are longer than b together.
    """
    fixed: list[Filling] = []
    changed = True
    while changed:
        changed = False
        for a in sorted(counts, reverse=True):
            while counts.get(a):
                left = sorted(length for length, n in counts.items() if n - (length == a) > 0)
                fits = bisect.bisect_right(left, capacity - a)
                if not fits:
                    fixed.append((counts.pop(a), [(a, 1)]))
                    changed = True
                    break
                b = left[fits - 1]
                smallest = _smallest(counts, a, 3)
                if a + b != capacity and not (len(smallest) < 2 or a + sum(smallest[:2]) > capacity) and not (
                        (len(smallest) < 3 or a + sum(smallest) > capacity)
                        and _best_two(counts, a, left[:fits], capacity - a) <= b):
                    break
                times = counts[a] // 2 if a == b else min(counts[a], counts[b])
                if len(smallest) >= 2 and a + b != capacity and a + sum(smallest[:2]) <= capacity:
                    times = 1  # the best two others may change with every set that leaves
                fixed.append((times, [(a, 2)] if a == b else [(a, 1), (b, 1)]))
                for length in (a, b):
                    counts[length] -= times
                for length in {a, b}:
                    if not counts[length]:
                        del counts[length]
                changed = True
    return fixed


def _smallest(counts: dict[int, int], a: int, n: int) -> list[int]:
    """The ``n`` shortest pieces beside one piece of length ``a``."""
    found: list[int] = []
    for length in sorted(counts):
        found += [length] * min(n - len(found), counts[length] - (length == a))
        if len(found) == n:
            break
    return found


def _best_two(counts: dict[int, int], a: int, left: list[int], room: int) -> int:
    """The longest total of two pieces that fit into ``room`` beside one piece of length ``a``."""
    best, low, high = 0, 0, len(left) - 1
    while low <= high:
        total = left[low] + left[high]
        if total > room:
            high -= 1
            continue
        if low < high or counts[left[low]] - (left[low] == a) >= 2:
            best = max(best, total)
        low += 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best-fit decreasing over counts: sequences with equal contents are handled together."""
    full: list[Filling] = []
    open_by_room: dict[int, list[Filling]] = {}
    rooms: list[int] = []

    def put(n: int, content: list[tuple[int, int]], room: int) -> None:
        if not room:
            full.append((n, content))
            return
        if room not in open_by_room:
            bisect.insort(rooms, room)
        open_by_room.setdefault(room, []).append((n, content))

    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                sequences, content, room = n, [], capacity
            else:
                room = rooms[at]
                sequences, content = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            each = min(room // length, n)
            filled = min(sequences, n // each)
            put(filled, [*content, (length, each)], room - each * length)
            if content and sequences > filled:
                put(sequences - filled, content, room)
            n -= filled * each
    return full + [filling for fillings in open_by_room.values() for filling in fillings]


def plan(counts: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """Per length, where its pieces go: rows of (first rank, first sequence, pieces per sequence, offset)."""
    left = dict(counts)
    fillings = reduce_by_dominance(left, capacity) + best_fit(left, capacity)
    rank = dict.fromkeys(counts, 0)
    places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in counts}
    sequence = 0
    for n, content in fillings:
        offset = 0
        for length, each in content:
            places[length].append((rank[length], sequence, each, offset))
            rank[length] += n * each
            offset += length * each
        sequence += n
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = 2048, order_by: tuple[str, ...] = ("id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; needs a ``length`` from 1 to ``capacity``.

    Other columns travel along. ``pieces`` is read twice and should be a stored table.
    Rows that tie in ``order_by`` may swap places. An empty table gives an empty result.
    """
    buckets = max(64, pieces.sparkSession.sparkContext.defaultParallelism * 4)
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(buckets)).cast("int"))
    counted = checkpointed(spread.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n")))
    # at most one row per length comes to the driver
    counts = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    if any(not 1 <= length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = pieces.sparkSession.sparkContext.broadcast(plan(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("length", "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("length", "_bucket").orderBy(*order_by)
    ranked = (spread.withColumn("_rank", F.row_number().over(within) - 1).join(starts, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_start")).select(*pieces.columns, "_rank"))
    schema = ranked.drop("_rank").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence = np.empty(len(batch), dtype=np.int64)
            offset = np.empty(len(batch), dtype=np.int64)
            lengths, ranks = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(lengths[order]) != 0]) if len(order) else []
            for rows in np.split(order, starts[1:]):
                length = int(lengths[rows[0]])
                table = places.value[length]
                at = table[np.searchsorted(table[:, 0], ranks[rows], side="right") - 1]
                inside = ranks[rows] - at[:, 0]
                sequence[rows] = at[:, 1] + inside // at[:, 2]
                offset[rows] = at[:, 3] + inside % at[:, 2] * length
            yield batch.drop(columns="_rank").assign(sequence_id=sequence, offset=offset)

    return ranked.mapInPandas(place, schema)
