"""Near-duplicates by SimHash, searched in a grid of bit counts.

A fingerprint is cut into 32 segments of two bits; the bits set in each segment are its
coordinates. One differing bit moves one coordinate by one, so the Manhattan distance of
two points never exceeds the number of differing bits. Points within distance d that are
cut into d + 3 blocks of coordinates agree in at least three blocks, and the values of
three blocks name a grid cell: all pairs within range meet in a cell. There the
Manhattan distance sorts out most pairs and the fingerprints decide.

Null texts count as empty. Texts without words have fingerprint zero and link like any
other. Rows with equal fingerprints are linked whatever their ids. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.decisions import apply_decisions
from panelcast.llm.text import text_or_empty
from panelcast.session import checkpointed

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555  # the lower bit of every two-bit segment
CELL_BLOCK = 2000  # points of a cell that are compared in one piece


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """Signed 64-bit SimHash of a text's word shingles: a bit is set if it is in over half of the hashes."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    if len(words) < shingle:
        shingle = len(words)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``digest`` of the text, and ``fingerprint`` (long) of every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(text.as_py(), shingle) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id", "digest", "fingerprint"])

    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("digest"),
                       text.cast("binary").alias("text"))
    return rows.mapInArrow(compute, "id long, digest long, fingerprint long")


def _bit_counts(value: Column) -> Column:
    """The point of a fingerprint: 32 two-bit fields that hold each segment's number of set bits."""
    low, high = value.bitwiseAND(F.lit(LOW_BITS)), F.shiftrightunsigned(value, 1).bitwiseAND(F.lit(LOW_BITS))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _cells(max_bits: int) -> list[int]:
    """Masks of the coordinates that name a cell: every choice of three out of ``max_bits`` + 3 blocks."""
    edges = [round(i * SEGMENTS / (max_bits + 3)) for i in range(max_bits + 4)]
    blocks = [sum(3 << 2 * i for i in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, 3)]
    return [mask - 2 ** 64 if mask >= 2 ** 63 else mask for mask in masks]


def link(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (``fingerprint``) up to ``max_bits`` apart.

    Within a piece of a cell only a spanning forest of the links is returned, so a dense
    cluster costs as many rows as it has members. Crowded cells are cut into pieces, and every
    pair of pieces is compared in a task of its own.
    """
    masks = F.array(*[F.lit(mask) for mask in _cells(max_bits)])
    spread = points.select("fingerprint", F.posexplode(masks).alias("choice", "mask"))
    cells = checkpointed(spread.select("fingerprint", "choice", _bit_counts(F.col("fingerprint")).bitwiseAND(
        F.col("mask")).alias("cell")))
    crowded = cells.groupBy("choice", "cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / CELL_BLOCK).cast("int")
    members = cells.join(crowded, ["choice", "cell"]).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.xxhash64("choice", "cell", F.least("part", "other"), F.greatest("part", "other")).alias("task"), "fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.empty((2, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([tail, np.stack([batch.column(i).to_numpy() for i in (0, 1)])], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.size else 0
            tail = rows[:, last:]  # its task may go on in the next batch
            yield _forest(rows[:, :last], max_bits)
        yield _forest(tail, max_bits)

    return met.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long").distinct()


def _forest(rows: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links between neighbours of the same task, reduced to one per member."""
    task, points = rows[0], rows[1].view(np.uint64)
    low = np.uint64(LOW_BITS)
    label = np.arange(len(task))
    counts = (points & low) + ((points >> np.uint64(1)) & low)
    step = 1
    pairs: list[tuple[np.ndarray, np.ndarray]] = []
    at = np.arange(len(task))
    while True:
        at = at[at + step < len(task)]
        at = at[task[at] == task[at + step]]
        if not len(at):
            break
        near = at[_manhattan(counts[at], counts[at + step]) <= max_bits]
        near = near[np.bitwise_count(points[near] ^ points[near + step]) <= max_bits]
        if len(near):
            pairs.append((near, near + step))
        step += 1
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs))
        while True:
            least = np.minimum(label[a], label[b])
            new = label.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            np.minimum.at(new, label[a], least)
            np.minimum.at(new, label[b], least)
            new = new[new]
            if np.array_equal(new, label):
                break
            label = new
    linked = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(rows[1][linked]), pa.array(rows[1][label[linked]])], ["a", "b"])


def _manhattan(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Manhattan distance of points whose 32 coordinates (0 to 2) are two-bit fields."""
    low = np.uint64(LOW_BITS)
    odd = (x ^ y) & low  # one of the two is 1, the other 0 or 2: distance 1
    far = ((x ^ y) >> np.uint64(1)) & low & ~odd  # 0 against 2: distance 2
    return np.bitwise_count(odd) + 2 * np.bitwise_count(far)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id``, ``digest``, ``fingerprint`` ``component_id``, the smallest id linked to
    it, and ``first_digest``, that document's text."""
    prints = checkpointed(fingerprints(docs, shingle, id_col, text_col))
    points = checkpointed(prints.groupBy("fingerprint").agg(F.min(F.struct(
        F.isnull("id").alias("unnamed"), "id", "digest")).alias("first")))
    found = connected_components(link(points, max_bits))
    members = checkpointed(points.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first"))
    smallest = members.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(members.drop("first").join(smallest, "component").select("fingerprint", "first"), "fingerprint").select(
        "id", "digest", "fingerprint", F.col("first.id").alias("component_id"), F.col("first.digest").alias("first_digest"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates: the one with the smallest id."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    kept = F.col("id").eqNullSafe(F.col("component_id")) & (F.col("digest") == F.col("first_digest"))
    return apply_decisions(docs, found.select("id", "digest", kept.alias("kept")), id_col, text_col, once=True)
