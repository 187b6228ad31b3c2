"""Toxicity from a support vector machine on a subsequence string kernel.

Two words are similar if they share subsequences of three letters, each counted less the
wider it is spread, so letters put between those of an insult ("id-io_t", "i d i o t") weaken
the match but don't break it. A power of this similarity is the kernel, so that only close matches
count. Words that come somewhat close are compared again without each of their letters, which finds an insult with a foreign letter in it. It is approximated from landmark words (Nyström), and a linear machine on these features is
trained on the words of labelled texts.

Which words of a toxic text are the toxic ones is not labelled: words that toxic training texts
hold far more often than chance allows count as such. A text scores as its worst word.

Null and empty texts score like a text of harmless words. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty

DECAY = 0.7
POWER = 4
FAINT = 0.7  # words that are less similar to every landmark are not looked at closer
GAPPED = 0.4  # words less similar than FAINT, but more than this, may be a landmark with a letter put in
SPAN = 7  # a subsequence spreads over at most SPAN + 1 letters
LETTERS = 32  # 0 stands for "no letter"; letters outside a to z share the last codes
MEMORY = 400_000  # scored words that a process remembers

SPACED = re.compile(r"(?<!\w)(?:\w[^\w\n]{1,2}){2,}\w(?!\w)")  # single letters with gaps between them
EDGES = ".,;:!?\"'()"
BETWEEN = re.compile(r"[\W_]+")
# digits and signs that often stand for a letter
LOOKALIKE = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})

_GAPS = [(a, b) for b in range(2, SPAN + 1) for a in range(1, b)]
# Least norm of a word by its number of letters; longer words have larger ones.
_NORMS = np.array([max(sum(DECAY ** (2 * b - 4) * max(n - b, 0) for _, b in _GAPS), 1e-9) ** 0.5 for n in range(200)])


class Machine(NamedTuple):
    landmarks: frozenset[str]  # letters of the landmark words
    points: np.ndarray  # one column of subsequence weights per landmark word
    weights: np.ndarray  # per landmark
    slope: float  # of the logistic curve over a text's worst word
    middle: float


def words_of(text: str) -> set[str]:
    """Lower-cased words of a text, with spelled-out words ("i d i o t") joined."""
    text = text.lower()
    words = set(text.split())
    words.update(BETWEEN.sub("", found) for found in SPACED.findall(text))
    return words


def letters_of(word: str) -> str:
    """A word's letters, without what stands around and between them."""
    return BETWEEN.sub("", word.strip(EDGES).translate(LOOKALIKE))


def letter_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all words in one row, SPAN zeros after each, and where each word starts."""
    kept = [letters_of(word) for word in words]
    text = ("\0" * SPAN).join(kept) + "\0" * (SPAN + 1)
    points = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points > 0, 27 + points % 5, 0))
    starts = np.r_[0, np.cumsum([len(word) + SPAN for word in kept])[:-1]]
    return codes.astype(np.int64), starts.astype(np.int64)


def _subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For every way to spread three letters: the subsequence that starts at each position, and its weight."""
    n = len(codes) - SPAN
    for a, b in _GAPS:
        first, second, third = codes[:n], codes[a:a + n], codes[b:b + n]
        code = (first * LETTERS + second) * LETTERS + third
        yield np.where((first > 0) & (second > 0) & (third > 0), code, 0), DECAY ** (b - 2)


def closest_possible(words: list[str], cover: np.ndarray) -> np.ndarray:
    """An upper bound of each word's similarity to any landmark, in one table look-up per subsequence.

    ``cover`` holds the largest weight that a subsequence has in any landmark.
    """
    found = []
    for i in range(0, len(words), 4000):  # small enough for the processor's cache
        codes, starts = letter_codes(words[i:i + 4000])
        codes = codes.astype(np.int32)
        n = len(codes) - SPAN
        first, second, total = codes[:n] * LETTERS ** 2, codes * LETTERS, np.zeros(n, dtype=np.float32)
        for a, b in _GAPS:
            total += DECAY ** (b - 2) * cover[first + second[a:a + n] + codes[b:b + n]]
        letters = np.minimum(np.diff(np.r_[starts, n + SPAN]) - SPAN, len(_NORMS) - 1)
        found.append(np.add.reduceat(total, starts) / _NORMS[letters])
    return np.concatenate(found)


def _profile(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and normalised weight of every subsequence of every word."""
    codes, starts = letter_codes(words)
    word = np.repeat(np.arange(len(words)), np.diff(np.r_[starts, len(codes)]))[:len(codes) - SPAN]
    keys = [(word * LETTERS ** 3 + code, code > 0, decay) for code, decay in _subsequences(codes)]
    key, at = np.unique(np.concatenate([key[hit] for key, hit, _ in keys]), return_inverse=True)
    weight = np.bincount(at, np.concatenate([np.full(hit.sum(), decay) for _, hit, decay in keys]), len(key))
    word = key // LETTERS ** 3
    norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, key % LETTERS ** 3, (weight / norm[word]).astype(np.float32)


def kernel(words: list[str], points: np.ndarray) -> np.ndarray:
    """Similarity of every word to every landmark, raised to ``POWER``."""
    similar = np.zeros((len(words), points.shape[1]), dtype=np.float32)
    for i in range(0, len(words), 1000):
        word, code, weight = _profile(words[i:i + 1000])
        if len(word):
            first = np.flatnonzero(np.r_[True, np.diff(word) != 0])
            similar[i + word[first]] = np.add.reduceat(weight[:, None] * points[code], first)
    return similar ** POWER


def toxic_words(texts: list[str], toxic: list[int]) -> tuple[dict[str, int], list[str]]:
    """Words that mark toxic texts beyond chance, with their number of texts, and words of harmless texts."""
    seen = (Counter(), Counter())
    for text, label in set(zip(texts, toxic)):
        seen[label].update({word.strip(EDGES) for word in words_of(text)})
    clean, bad = seen
    share = -np.log(max(sum(toxic), 1) / max(len(toxic), 1))
    # a word in k toxic texts and no other has a chance of share ** k; weigh that against the number of such words
    as_often = np.cumsum(np.bincount(list(bad.values()) or [0])[::-1])[::-1]
    marks = {w: n for w, n in bad.items() if n > 1 and len(w) > 2 and n > 20 * clean[w]
             and n * share > np.log(as_often[n]) + 3}
    others = sorted((w for w in clean if len(w) > 2 and w not in marks), key=lambda w: (-clean[w], w))
    return dict(sorted(marks.items(), key=lambda item: (-item[1], item[0]))), others


def fit(texts: list[str], toxic: list[int], landmarks: int = 96, harmless: int = 20_000, rounds: int = 400) -> Machine:
    """Train on whole texts and their labels (1: toxic)."""
    marks, others = toxic_words(texts, toxic)
    if not marks or not others:
        return Machine(frozenset(), np.zeros((LETTERS ** 3, 1), dtype=np.float32), np.zeros(1), 1.0, 3.0)
    others = others[::max(1, len(others) // harmless)]
    chosen = list(marks)[:landmarks]
    points = np.zeros((LETTERS ** 3, len(chosen)), dtype=np.float32)
    word, code, weight = _profile(chosen)
    points[code, word] = weight
    values, vectors = np.linalg.eigh(kernel(chosen, points) + 1e-3 * np.eye(len(chosen)))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    rows = kernel([*marks, *others], points) @ root
    side = np.r_[np.ones(len(marks)), -np.ones(len(others))]
    often = np.array(list(marks.values()), dtype=float)
    balance = np.r_[0.5 * often / often.sum(), np.full(len(others), 0.5 / len(others))]
    weights, bias = np.zeros(rows.shape[1]), 0.0
    for _ in range(rounds):  # squared hinge loss
        slack = np.maximum(1 - side * (rows @ weights + bias), 0) * side * balance
        weights += slack @ rows - 1e-5 * weights
        bias += slack.sum()
    machine = Machine(frozenset(map(letters_of, chosen)), points, root @ weights, 1.0, 0.0)
    known: dict[str, float] = {}
    value = np.array(text_values(machine, texts, known))
    return machine._replace(**_logistic(value, np.array(toxic, dtype=float)))


def _logistic(value: np.ndarray, label: np.ndarray) -> dict[str, float]:
    """Slope and middle of the logistic curve that fits the labels best, by Newton's method."""
    x = np.column_stack([value, np.ones(len(value))])
    theta = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (x * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        theta += np.clip(np.linalg.solve(slope, x.T @ (label - chance) - 1e-2 * theta), -5, 5)
    slope = max(theta[0], 1e-3)
    return {"slope": float(slope), "middle": float(-theta[1] / slope)}


def without_a_letter(word: str) -> list[str]:
    """Everything that is left of a word without one of its inner letters."""
    letters = letters_of(word)
    return [letters[:i] + letters[i + 1:] for i in range(1, len(letters) - 1)]


def word_values(machine: Machine, words: list[str], cover: np.ndarray) -> dict[str, float]:
    """The value of every word: its own, or that of what is left without a letter that was put in.

    A foreign letter in a short word takes more from the kernel than it changes for a reader, so words that come
    somewhat close are looked at again without each of their letters. Only a rest that is a landmark counts.
    """
    bound = closest_possible(words, cover)
    near = [words[i] for i in np.flatnonzero(bound >= FAINT)]
    values = dict.fromkeys(words, 0.0) | dict(zip(near, (kernel(near, machine.points) @ machine.weights).tolist()))
    rests = [(words[i], rest) for i in np.flatnonzero(bound >= GAPPED) for rest in without_a_letter(words[i]) if rest in machine.landmarks]
    for (word, _), value in zip(rests, (kernel([rest for _, rest in rests], machine.points) @ machine.weights).tolist()):
        values[word] = max(values[word], value)
    return values


def text_values(machine: Machine, texts: list[str], known: dict[str, float]) -> list[float]:
    """The value of every text's worst word; ``known`` remembers words between calls."""
    cover = machine.points.max(axis=1)
    found = []
    for at in range(0, len(texts), 50):
        sets = [words_of(text) for text in texts[at:at + 50]]
        if len(known) > MEMORY:
            known.clear()
        new = list(set().union(*sets).difference(known))
        if new:
            known.update(word_values(machine, new, cover))
        found += [max(map(known.__getitem__, words), default=0.0) for words in sets]
    return found


def train(sample: DataFrame) -> Machine:
    """Fit on a bounded sample of ``text`` and ``label`` (1: toxic)."""
    rows = sample.toPandas().sort_values("text", kind="stable")
    return fit(rows["text"].tolist(), rows["label"].tolist())


def score(docs: DataFrame, machine: Machine, text_col: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``score`` from 0 (harmless) to 1 (toxic)."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    rows = docs.select(*keep, text_or_empty(text_col).alias("_text"))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, known = shared.value, {}
        for batch in batches:
            value = np.array(text_values(machine, batch["_text"].tolist(), known))
            chance = 1 / (1 + np.exp(-np.clip(machine.slope * (value - machine.middle), -30, 30)))
            yield batch.drop(columns="_text").assign(score=chance)

    return rows.mapInPandas(predict, rows.drop("_text").withColumn("score", F.lit(0.0)).schema)
