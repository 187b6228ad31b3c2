"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed three-byte n-grams of its lower-cased letters, weighted
by TF-IDF and normalised. Every language has several centroids, found by clustering its
training texts, since one language may come in several styles. The closest centroid by cosine gives the
language; a text further from it than that centroid's training texts are is marked as rejected.

Null texts and texts without letters are ``und`` with score 0. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty
from panelcast.llm.training import sample_per_label
from panelcast.session import checkpointed

DIMENSIONS = 1 << 13
NOT_LETTERS = re.compile(r"[\W\d_]+")


class Centroids(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # inverse document frequency per dimension
    points: np.ndarray  # one unit vector per row
    radius: np.ndarray  # least cosine that a text of the centroid should have


def ngram_counts(text: str) -> np.ndarray | None:
    """Counts of hashed three-byte n-grams within and at the edges of words; None without letters."""
    letters = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, letters)):  # fractions and raised digits count as word characters
        return None
    data = np.frombuffer(f" {letters} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    grams = (data[:-2] * 65599 + data[1:-1]) * 65599 + data[2:]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; starts from texts far from each other. Centroids and each one's lowest cosines."""
    points = vectors[:1]
    while len(points) < min(k, len(vectors)):
        points = np.vstack([points, vectors[np.argmin((vectors @ points.T).max(axis=1))]])
    for _ in range(rounds):
        nearest = (vectors @ points.T).argmax(axis=1)
        points = _unit(np.stack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else points[i]
                                 for i in range(len(points))]))
    similar = vectors @ points.T
    nearest = similar.argmax(axis=1)
    radius = [np.quantile(similar[nearest == i, i], 0.001) if (nearest == i).any() else 1.0 for i in range(len(points))]
    return points, np.array(radius)


def fit(texts: DataFrame, per_language: int = 800, clusters: int = 3) -> Centroids:
    """Learn from rows of ``text`` and ``lang``: at most about ``per_language`` texts of each language.

    Languages are clustered in tasks of their own; only centroids reach the driver.
    """
    usable = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sample = checkpointed(sample_per_label(usable, "lang", per_language, "text"))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for counts in filter(lambda c: c is not None, map(ngram_counts, batch["text"])):
                total, n = total + (counts > 0), n + 1
        yield pd.DataFrame({"n": [n], "found": [total]})

    parts = sample.select("text").mapInPandas(frequencies, "n long, found array<double>")
    found = parts.select("n", F.posexplode("found").alias("i", "v")).groupBy("i").agg(
        F.sum("n").alias("n"), F.sum("v").alias("v")).orderBy("i").toPandas()
    if found.empty or not found["n"].iloc[0]:
        return Centroids([], np.ones(DIMENSIONS), np.zeros((0, DIMENSIONS)), np.zeros(0))
    weights = np.log((1 + found["n"].to_numpy()) / (1 + found["v"].to_numpy())) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = [c for c in map(ngram_counts, group["text"].sort_values()) if c is not None]
        if not vectors:
            return pd.DataFrame({"lang": [], "point": [], "radius": []})
        points, radius = _cluster(_unit(np.sqrt(np.stack(vectors)) * weights), clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "point": list(points), "radius": radius})

    learned = sample.groupBy("lang").applyInPandas(centroids, "lang string, point array<double>, radius double").toPandas()
    learned = learned.sort_values(["lang", "radius"], kind="stable")
    return Centroids(learned["lang"].tolist(), weights, np.stack(learned["point"]), learned["radius"].to_numpy())


def classify(docs: DataFrame, model: Centroids, text_col: str = "text", keep: tuple[str | Column, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, text_or_empty(text_col).alias("_text"))
    schema = rows.drop("_text").withColumns({
        "lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(False)}).schema

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        weighted = (model.points * model.weights).astype(np.float32).T
        squares = (model.weights ** 2).astype(np.float32)
        for batch in batches:
            names, scores, rejected = [], [], []
            for text in batch["_text"]:
                counts = ngram_counts(text) if len(model.languages) else None
                if counts is None:
                    names.append("und"), scores.append(0.0), rejected.append(True)
                    continue
                at = np.flatnonzero(counts)
                found = counts[at].astype(np.float32)
                cosine = (np.sqrt(found) @ weighted[at]) / np.sqrt(found @ squares[at])
                best = int(cosine.argmax())
                names.append(model.languages[best])
                scores.append(float(min(max(cosine[best], 0.0), 1.0)))
                rejected.append(bool(cosine[best] < model.radius[best]))
            yield batch.drop(columns="_text").assign(lang_pred=names, score=scores, rejected=rejected)

    return rows.mapInPandas(predict, schema)
