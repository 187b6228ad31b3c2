"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad, judged by its own make-up, by that of the lines before and
after it, and by their labels. Each line's probability of being good comes from a
forward-backward pass; a document's score is their mean weighted by line length.

Null and empty texts have one empty line. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty

# Classes of bytes whose shares describe a line.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", ".,;:?'\"()-", "#*$%&|<>!=_/\\{}[]^~@+"]


class Field(NamedTuple):
    own: np.ndarray  # weights of a line's features, and of its neighbours'
    before: np.ndarray
    after: np.ndarray
    change: np.ndarray  # score of (label, next label)


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line of all texts, and the number of lines of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    table = np.full(256, len(CLASSES), dtype=np.uint8)
    for i, members in enumerate(CLASSES):
        table[list(members.encode())] = i
    table[ord("\n")] = 255
    ends = np.flatnonzero(data == 10)
    starts = np.r_[0, ends[:-1] + 1]
    length = ends - starts
    kinds = table[data]
    # a share is taken of the visible characters, so that spacing doesn't dilute it
    counts = np.stack([np.add.reduceat(kinds == i, starts, dtype=np.int32) for i in range(len(CLASSES) + 1)], axis=1)
    visible = np.maximum(length - counts[:, 3], 1)[:, None]
    share = counts / visible
    last = data[np.maximum(ends - 1, 0)]
    words = counts[:, 3] + 1
    features = np.column_stack([
        np.ones(len(ends)), share, share > 0.25, np.log1p(length) / 5, np.log1p(length / words) / 3,
        np.isin(last, list(b".!?")) & (length > 0)]).astype(np.float32)
    lines = np.array([text.count(b"\n") + 1 for text in texts], dtype=np.int64)
    return features, length, lines


def _scores(field: Field, features: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Log-odds of good against bad of every line, from its own and its neighbours' features."""
    first = np.r_[0, np.cumsum(lines)[:-1]]
    before, after = features @ field.before, features @ field.after
    before, after = np.r_[0, before[:-1]], np.r_[after[1:], 0]
    before[first], after[first + lines - 1] = 0, 0
    return features @ field.own + before + after


def marginals(field: Field, odds: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per line the probability of being good, and the expected counts of (label, next label).

    All documents advance together, longest first, so that those still running are a prefix.
    """
    order = np.argsort(-lines, kind="stable")
    first = np.r_[0, np.cumsum(lines)[:-1]][order]
    n = lines[order]
    emit = np.stack([np.exp(-np.maximum(odds, 0)), np.exp(np.minimum(odds, 0))], axis=1)
    change = np.exp(field.change - field.change.max())
    forward, backward = emit.copy(), np.ones_like(emit)
    steps = int(n[0]) if len(n) else 0
    running = np.searchsorted(-n, -np.arange(steps), side="left")
    forward[first] /= forward[first].sum(axis=1, keepdims=True)
    for t in range(1, steps):
        at = first[:running[t]] + t
        new = (forward[at - 1] @ change) * emit[at]
        forward[at] = new / new.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(steps - 1, 0, -1):
        at = first[:running[t]] + t
        ahead = emit[at] * backward[at]
        joint = forward[at - 1][:, :, None] * change * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        new = ahead @ change.T
        backward[at - 1] = new / new.sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def fit(texts: list[str], good: list[int], rounds: int = 150, rate: float = 0.05, penalty: float = 1e-3) -> Field:
    """Maximum likelihood by gradient ascent; every line carries its document's label."""
    features, _, lines = line_features([text.encode("utf-8", "replace") for text in texts])
    width = features.shape[1]
    label = np.repeat(np.array(good, dtype=np.float64), lines)
    first = np.r_[0, np.cumsum(lines)[:-1]]
    inner = np.ones(len(label), dtype=bool)
    inner[first] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[:-1][inner[1:]].astype(int), label[1:][inner[1:]].astype(int)), 1)
    # long documents count as much as short ones
    weight = np.repeat(1 / lines, lines)
    previous, following = np.vstack([features[:1] * 0, features[:-1]]), np.vstack([features[1:], features[:1] * 0])
    previous[first], following[first + lines - 1] = 0, 0
    theta, speed, scale = np.zeros(3 * width + 4), np.zeros(3 * width + 4), np.zeros(3 * width + 4)
    for step in range(1, rounds + 1):
        field = _field(theta, width)
        chance, pairs = marginals(field, _scores(field, features, lines), lines)
        gap = (label - chance) * weight
        gradient = np.r_[gap @ features, gap @ previous, gap @ following, ((seen - pairs) / len(label)).ravel()]
        gradient = gradient / len(lines) - penalty * theta
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient ** 2
        theta = theta + rate * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return _field(theta, width)


def _field(theta: np.ndarray, width: int) -> Field:
    return Field(theta[:width], theta[width:2 * width], theta[2 * width:3 * width], theta[3 * width:].reshape(2, 2))


def quality(field: Field, texts: list[str]) -> np.ndarray:
    """The length-weighted share of good lines of every text."""
    features, length, lines = line_features([text.encode("utf-8", "replace") for text in texts])
    chance, _ = marginals(field, _scores(field, features, lines), lines)
    first = np.r_[0, np.cumsum(lines)[:-1]]
    weight = length + 1e-6
    return np.clip(np.add.reduceat(chance * weight, first) / np.add.reduceat(weight, first), 0, 1)


def train(sample: DataFrame) -> Field:
    """Fit on a bounded sample of ``text`` and ``label`` (1: good). Without any, every text will score one half."""
    rows = sample.toPandas().sort_values("text", kind="stable")
    if len(rows):
        return fit(rows["text"].tolist(), rows["label"].tolist())
    width = line_features([b""])[0].shape[1]
    return _field(np.zeros(3 * width + 4), width)


def score(docs: DataFrame, field: Field, text_col: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score`` from 0 (bad) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.select(*keep, text_or_empty(text_col).alias("_text"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [quality(shared.value, part.tolist()) for part in
                     (batch["_text"].iloc[i:i + 2000] for i in range(0, len(batch), 2000))]
            yield batch.drop(columns="_text").assign(score=np.concatenate(found) if found else np.zeros(0))

    return rows.mapInPandas(predict, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)
