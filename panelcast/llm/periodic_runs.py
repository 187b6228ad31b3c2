"""Find stretches of words that repeat themselves over and over, and cut the repeats out.

A run is a stretch whose words recur at a fixed distance, its period, at least
``MIN_REPEATS`` times and over at least ``MIN_WORDS`` words; it ends where neither neighbour
continues the pattern. Runs of different periods may overlap.

Candidates come from matches inside the text. Take a run of period q and blocks of 2^k words
with q <= 2^k < 2q that start at every multiple of half their length. One of them lies in the run
early enough for the same words to follow q words later, and no match is nearer. So each block asks for
its next occurrence within the window of its own length that follows: its occurrences are an interval of the
suffix array, and a wavelet tree over that array gives the smallest position in the
interval after the block's own. The distance is a candidate period, and the run is what
it extends to. Blocks of all sizes from 1 word on cover every period.

Null texts count as empty; a text without words has no runs. Rows are judged on their own, so
repeated rows get equal results, and an empty table gives an empty result. Only the id and the text are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty

MIN_WORDS = 6
MIN_REPEATS = 4  # candidates are complete from four repeats on
BATCH_WORDS = 1 << 15  # texts are searched together until they hold so many words

RESULT = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


class WaveletTree:
    """Answers, for many intervals of an array of distinct numbers at once, which number is the next larger one."""

    def __init__(self, values: np.ndarray):
        self.zeros = []  # by bit, highest first: how many numbers before each place have it unset
        for bit in reversed(range(max(1, int(len(values) - 1).bit_length()))):
            is_set = (values >> bit & 1).astype(bool)
            self.zeros.append((bit, np.concatenate(([0], np.cumsum(~is_set))).astype(np.int32)))
            values = np.concatenate((values[~is_set], values[is_set]))

    def _smaller(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How many numbers at the places from ``low`` to before ``high`` are smaller than ``least``."""
        found = np.zeros_like(low)
        for bit, zeros in self.zeros:
            low_zeros, high_zeros = zeros[low], zeros[high]
            is_set = (least >> bit & 1).astype(bool)
            found += np.where(is_set, high_zeros - low_zeros, 0)
            low = np.where(is_set, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_set, zeros[-1] + high - high_zeros, high_zeros)
        return found

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The smallest number of at least ``least`` at the places from ``low`` to before ``high``; -1 if none."""
        answer, rank = np.full_like(low, -1), self._smaller(low, high, least)
        some = rank < high - low
        low, high, rank = low[some], high[some], rank[some]
        found = np.zeros_like(low)
        for bit, zeros in self.zeros:
            low_zeros, high_zeros = zeros[low], zeros[high]
            unset = high_zeros - low_zeros
            is_set = rank >= unset
            rank = np.where(is_set, rank - unset, rank)
            found |= is_set.astype(found.dtype) << bit
            low = np.where(is_set, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_set, zeros[-1] + high - high_zeros, high_zeros)
        answer[some] = found
        return answer


def suffix_array(words: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by the ``reach`` words from there on, and where in that order prefixes part.

    The second array gives for each place the smallest k for which the 2^k words there differ from
    those of the place before (a large number if none).
    """
    n, level = len(words), 0
    order = np.argsort(words)
    parts = np.concatenate(([True], np.diff(words[order]) != 0))
    parted = np.where(parts, 0, 127).astype(np.int8)
    while 1 << level < reach and not parts.all():
        rank = np.empty(n, np.int64)
        rank[order] = np.maximum.accumulate(np.where(parts, np.arange(n), 0))
        key = rank * (n + 1)
        key[:n - (1 << level)] += rank[1 << level:] + 1
        order = np.argsort(key)
        parts = np.concatenate(([True], np.diff(key[order]) != 0))
        level += 1
        parted[parts & (parted == 127)] = level
    return order, parted


def candidates(words: np.ndarray, longest: int) -> np.ndarray:
    """Pairs of period and position at which some words are followed by the same ones a period later, sorted."""
    order, parted = suffix_array(words, longest // MIN_REPEATS)
    n = len(words)
    tree, place, found = WaveletTree(order.astype(np.int32)), np.empty(n, np.int32), []
    place[order] = np.arange(n, dtype=np.int32)
    level = 0
    while True:
        starts = np.flatnonzero(parted <= level).astype(np.int32)
        if len(starts) == n:
            break
        interval = np.cumsum(parted <= level, dtype=np.int32) - 1
        block = np.arange(0, n, max(1, 1 << level >> 1), dtype=np.int32)
        mine = interval[place[block]]
        low, high = starts[mine], np.append(starts, np.int32(n))[mine + 1]
        repeated = high - low > 1
        block, low, high = block[repeated], low[repeated], high[repeated]
        period = tree.successor(low, high, block + 1) - block
        near = (period > 0) & (period <= 1 << level)
        found.append(np.stack((period[near], block[near]), axis=1))
        if 1 << level >= longest // MIN_REPEATS:
            break
        level += 1
    return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int32)


def _equal(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading elements of two arrays agree."""
    done, step, most = 0, 16, min(len(left), len(right))
    while done < most:
        differs = left[done:min(done + step, most)] != right[done:min(done + step, most)]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + step, step * 2
    return most


def find_runs(words: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by start, then period.

    ``words`` holds a number for each word; every text ends with a number that occurs once.
    ``longest`` is the number of words of the longest text.
    """
    runs, last_period, last_end = [], 0, 0
    for period, at in candidates(words, longest).tolist():
        if period == last_period and at + period < last_end:
            continue  # lies in the run found before
        end = at + period + _equal(words[at:], words[at + period:])
        start = at - _equal(words[:at][::-1], words[:at + period][::-1])
        last_period, last_end = period, end
        if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _search(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    """The result rows of some texts, given as lists of words."""
    numbers = defaultdict(count().__next__)  # gives every new word the next number
    codes, ends = [], []
    for number, words in enumerate(texts):
        codes.extend(map(numbers.__getitem__, words))
        codes.append(-1 - number)
        ends.append(len(codes))
    runs: list[list] = [[] for _ in texts]
    found = find_runs(np.array(codes, np.int64), max(map(len, texts)))
    owners = np.searchsorted(ends, [start for start, _, _ in found], side="right").tolist() if found else []
    for owner, (start, length, period) in zip(owners, found):
        runs[owner].append({"start": start - (ends[owner - 1] if owner else 0), "length": length, "period": period})
    collapsed = []
    for words, mine in zip(texts, runs):
        if mine:
            keep = np.ones(len(words), bool)
            for run in mine:
                keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        collapsed.append(b" ".join(words).decode())
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array([len(words) for words in texts], pa.int64()), pa.array(runs, run_type),
         pa.array(collapsed, pa.string())], names=["id", "n_words", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``n_words``, its ``runs`` and the text without their repeats.

    Runs are ordered by start, then period; positions count words from 0. ``collapsed`` keeps the first
    period of every run and joins the words left by single spaces.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for row_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # splitting bytes cuts at the six ASCII white-space characters only
                words = text.encode().split()
                ids.append(row_id)
                texts.append(words)
                held += len(words) + 1
                if held >= BATCH_WORDS:
                    yield _search(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield _search(ids, texts)

    return docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(search, RESULT)
