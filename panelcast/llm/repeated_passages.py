"""Remove passages that an earlier document already holds.

A byte is removed if a string of ``size`` bytes that covers it also starts in a document with a
smaller id. Equal strings are found with a Burrows-Wheeler transform of the whole collection,
built column by column: every round puts one more symbol in front of every document's suffix.
These symbols, in the order of the suffixes behind them, are the transform's next column; a
stable sort by them alone gives the new order, and the common prefixes of neighbours follow from those
of the round before. No two suffixes are ever compared.

Over whole documents this would take as many rounds as the longest one has bytes. Instead every string
of ``size`` bytes is sorted with those that hold the same anchor, the 24 bytes with the smallest
hash within it. Equal strings have equal anchors at equal places, so nothing is lost, and a
collection has at most 2 * ``size`` - 24 columns. An anchor that very many documents hold is split by what
stands beside it: every string reaches at least 13 bytes (for 50) past one end of its anchor, and only
strings that agree there are sorted together. Spark's sorted shuffle files are the sequential
external files: tasks stream through them and keep only strings that are new. Fragments that equal
one of an earlier document in the same batch are settled before the shuffle, so a passage that
very many documents share reaches the sort about once per batch.

Null texts count as empty. Rows with a null id come after all others. Rows that share an id are taken for
deliveries of one document. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty
from panelcast.session import broadcast_if_small, new_run_dir, session_conf

ANCHOR = 24
NEVER = 2 ** 63 - 1  # above every key
LAST = NEVER - 1  # key of documents without an id
COMMON = 10_000  # pieces of one anchor from which on they are split; results don't depend on it
CHUNK = 1 << 22  # bytes of text that are searched for anchors at a time


def _hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes that start at each position."""
    value, width = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < ANCHOR:
        step = min(width, ANCHOR - width)
        value = (value[:-step] ^ (value[:-step] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + value[step:]
        width += step
    return value ^ (value >> np.uint64(29))


def anchors(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``size`` bytes in each text.

    Returns per anchor its hash (48 bits), its text's number, its position, and the first and
    last start of the strings that it stands for.
    """
    found: list[tuple[np.ndarray, ...]] = []
    group: list[tuple[int, int, bytes]] = []
    room = CHUNK
    for number, text in enumerate(texts):
        for at in range(0, max(len(text) - size + 1, 0), CHUNK):
            part = text[at:at + CHUNK + size - 1]
            if len(part) > room:
                found.append(_anchors(group, size))
                group, room = [], CHUNK
            group.append((number, at, part))
            room -= len(part)
    found.append(_anchors(group, size))
    return tuple(np.concatenate(column) for column in zip(*found))


def _anchors(parts: list[tuple[int, int, bytes]], size: int) -> tuple[np.ndarray, ...]:
    if not parts:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    lengths = np.array([len(part) for _, _, part in parts])
    starts = np.r_[0, np.cumsum(lengths)[:-1]]
    hashes = _hashes(np.frombuffer(b"".join(part for _, _, part in parts), dtype=np.uint8))
    # smallest hash in every window; of equal ones the leftmost, since positions fill the lower bits
    least = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
    width, window = 1, size - ANCHOR + 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    part = np.repeat(np.arange(len(parts)), lengths)[:len(at)]
    inside = np.arange(len(at)) + size <= (starts + lengths)[part]
    begin = np.flatnonzero(inside)
    chosen = at[begin]
    first = np.flatnonzero(np.r_[True, (np.diff(chosen) != 0) | (np.diff(begin) != 1)])
    last = np.r_[first[1:] - 1, len(begin) - 1]
    part = part[begin[first]]
    shift = np.array([offset for _, offset, _ in parts])[part] - starts[part]
    return ((hashes[chosen[first]] >> np.uint64(16)).astype(np.int64), np.array([n for n, _, _ in parts])[part],
            chosen[first] + shift, begin[first] + shift, begin[last] + shift)


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest of ``values[first]`` to ``values[last]``, for many ranges at once."""
    found, level, width = np.empty(len(first), dtype=values.dtype), np.frexp(last - first + 1)[1] - 1, 1
    for step in range(level.max(initial=-1) + 1):
        at = np.flatnonzero(level == step)  # ranges that two stretches of this width cover
        found[at] = np.minimum(values[first[at]], values[last[at] - width + 1])
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return found


def insert_column(symbols: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put one symbol in front of every suffix.

    ``symbols`` is the transform's column, in the order of the suffixes; ``common`` is the length of the prefix
    that each suffix shares with the one before it. Returns the old places in their new order, and the new ``common``.
    """
    order = np.argsort(symbols, kind="stable")
    same = np.flatnonzero(symbols[order[1:]] == symbols[order[:-1]]) + 1
    updated = np.zeros_like(common)
    updated[same] = least_between(common, order[same - 1] + 1, order[same]) + 1
    return order, updated


def repeated(keys: np.ndarray, columns: np.ndarray, low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Per row and start column, whether the string there also starts in a row with a smaller key.

    ``columns`` holds one text fragment per row, all aligned at their anchors; ``low`` and ``high`` are the
    first and last column at which a string of the row starts. One column is inserted per round, from the last to the first.
    """
    rows, width = columns.shape
    found = np.zeros((rows, width - size + 1), dtype=bool)
    if not rows:
        return found
    text, suffixes, common = np.ascontiguousarray(columns.T), np.arange(rows), np.zeros(rows, dtype=np.uint16)
    for column in range(width - 1, -1, -1):
        order, common = insert_column(text[column, suffixes], common)
        suffixes = suffixes[order]
        if column > width - size:
            continue
        # suffixes with equal strings are neighbours; rows without a string here take no part
        new = common < size
        new[0] = True
        key = np.where((low[suffixes] <= column) & (column <= high[suffixes]), keys[suffixes], NEVER)
        first = np.minimum.reduceat(key, np.flatnonzero(new))[np.cumsum(new) - 1]
        found[suffixes, column] = (key > first) & (key != NEVER)
    return found


def _aligned(fragments: list[bytes], low: np.ndarray, size: int) -> np.ndarray:
    """Fragments as rows of equal width, each shifted to its first start column."""
    width = 2 * size - ANCHOR
    return np.frombuffer(b"".join((b"\0" * int(at) + text).ljust(width, b"\0") for at, text in zip(low, fragments)),
                         dtype=np.uint8).reshape(-1, width)


def _settled(keys: np.ndarray, pieces: pa.Array) -> np.ndarray:
    """Whether each piece equals one with a smaller key, so that all its strings are repeats."""
    code = pieces.dictionary_encode().indices.to_numpy()
    least = np.full(len(code), NEVER)
    np.minimum.at(least, code, keys)
    return keys > least[code]


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of true values."""
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edge == 1)
    return row, first, np.nonzero(edge == -1)[1] - 1


def split_common(pieces: DataFrame, common: DataFrame, size: int) -> DataFrame:
    """``pieces`` with the ``group`` in which each is sorted: its anchor or, for ``common`` ones, also the bytes beside it.

    A piece of a common anchor becomes up to two: one for the strings that hold enough bytes before
    the anchor, one for the others, which hold enough behind it. Equal strings stay in one group.
    """
    reach = size - ANCHOR  # bytes of a string beside its anchor
    beside = reach // 2
    middle = reach - beside  # the last start column with so many bytes before the anchor
    low, high = F.col("low"), F.col("low") + F.length("piece") - size

    def part(first: Column, last: Column, column: int) -> Column:
        group = F.xxhash64("anchor", F.lit(column), F.substring("piece", column - low + 1, F.lit(beside)))
        return F.when(first <= last, F.struct(
            group.alias("group"), (F.col("start") + first - low).alias("start"), first.alias("low"),
            F.substring("piece", first - low + 1, last - first + size).alias("piece")))

    whole = F.struct(F.col("anchor").alias("group"), "start", "low", "piece")
    halves = F.array_compact(F.array(part(low, F.least(high, F.lit(middle)), middle),
                                     part(F.greatest(low, F.lit(middle + 1)), high, size)))
    marked = pieces.join(broadcast_if_small(common.withColumn("common", F.lit(True))), "anchor", "left")
    parts = F.when(F.col("common"), halves).otherwise(F.array(whole))
    return marked.select("key", F.explode(parts).alias("part")).select("part.group", "key", "part.start", "part.low", "part.piece")


def remove_repeats(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and the bytes ``kept``."""
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)).alias("key"),
                        text_or_empty(text_col).cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, number, *_ = anchors(batch.column(1).to_pylist(), size)
            pairs = np.unique(np.stack([number, hashes]), axis=1) if len(hashes) else np.zeros((2, 0), dtype=np.int64)
            keys = batch.column(0).to_numpy()[pairs[0]]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(pairs[1])], ["key", "anchor"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column(1).to_pylist()
            hashes, number, at, begin, end = anchors(data, size)
            wanted = batch.column(2)
            spread = np.uint64(0x9E3779B97F4A7C15)
            owner = np.repeat(np.arange(len(data)), np.diff(wanted.offsets.to_numpy()))
            listed = wanted.flatten().to_numpy().astype(np.uint64) ^ owner.astype(np.uint64) * spread
            hit = np.flatnonzero(np.isin(hashes.astype(np.uint64) ^ number.astype(np.uint64) * spread, listed))
            for part in np.array_split(hit, len(hit) // 100_000 + 1):
                pieces = pa.array(
                    [data[n][a:b + size] for n, a, b in zip(number[part], begin[part], end[part])], pa.binary())
                keys = batch.column(0).to_numpy()[number[part]]
                pieces = pc.if_else(pa.array(_settled(keys, pieces)), pa.scalar(None, pa.binary()), pieces)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[part]), pa.array(keys), pa.array(begin[part]), pa.array(end[part] + size),
                    pa.array(begin[part] - at[part] + size - ANCHOR), pieces],
                    ["anchor", "key", "start", "end", "low", "piece"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group and key, so whatever a string repeats came before it."""
        held: tuple | None = None  # rows of the latest group that brought new strings
        for batch in batches:
            group, keys, begin, low = (batch.column(i).to_numpy() for i in range(4))
            pieces = batch.column(4).to_pylist()
            columns, high = _aligned(pieces, low, size), low + np.array([len(p) for p in pieces], dtype=np.int64) - size
            old = 0
            if held is not None and len(keys):
                old = len(held[0])
                group, keys, columns, low, high = (
                    np.concatenate(both) for both in zip(held, (group, keys, columns, low, high)))
            if not len(keys):
                continue
            found = repeated(keys, columns, low, high, size)
            brings_new = (found.sum(axis=1) < high - low + 1) & (group == group[-1])
            held = tuple(x[brings_new] for x in (group, keys, columns, low, high))
            row, first, last = _runs(found[old:])
            start = begin[row] + first - low[old:][row]
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[old:][row]), pa.array(start), pa.array(start + last - first + size)], ["key", "start", "end"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(text, spans or []) for text, spans in zip(
                batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            values = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *values], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    folder = new_run_dir(docs.sparkSession, "repeated_passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        """Each step is stored, and its shuffle files are deleted before the next one makes its own."""
        with session_conf(docs.sparkSession, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    documents = Window.partitionBy("anchor")
    seen = texts.mapInArrow(find, "key long, anchor long")
    shared = seen.select("key", "anchor", (F.max("key").over(documents) > F.min("key").over(documents)).alias("shared"))
    # a document has fewer anchors than bytes, so these lists are no longer than the document
    wanted = stored(shared.where("shared").groupBy("key").agg(F.collect_list("anchor").alias("anchors")), "wanted")
    # neighbouring pieces overlap, so they take little room when stored, and the texts' shuffle files can go
    pieces = stored(texts.join(wanted, "key").mapInArrow(
        cut, "anchor long, key long, start long, end long, low long, piece binary"), "pieces")
    unsettled = pieces.where("piece is not null").select("anchor", "key", "start", "low", "piece")
    common = stored(unsettled.groupBy("anchor").count().where(F.col("count") > COMMON).select("anchor"), "common")
    spans = split_common(unsettled, common, size).repartition("group").sortWithinPartitions("group", "key").mapInArrow(
        compare, "key long, start long, end long").union(pieces.where("piece is null").select("key", "start", "end"))
    removed = stored(spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("spans")), "removed")
    return texts.join(removed, "key", "left").mapInArrow(
        remove, "key long, n_bytes long, n_removed long, n_spans long, kept binary").select(
        F.when(F.col("key") != LAST, F.col("key")).alias("id"), "n_bytes", "n_removed", "n_spans", "kept")


def _without(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Length, removed bytes, number of removed runs, and the rest of a text."""
    kept, at, runs, edge = [], 0, 0, -1
    for start, end in sorted((span["start"], min(span["end"], len(text))) for span in spans):
        if end <= at and edge >= start:
            continue
        if start > edge or edge < 0:
            kept.append(text[at:start])
            runs += 1
        at = edge = max(at, end)
    kept.append(text[at:])
    left = b"".join(kept)
    return len(text), len(text) - len(left), runs, left
