"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every text gets counts of words, symbols, repeated lines and repeated three-word
windows. Fixed limits reject texts that are too short or repeat themselves. The rest is
judged by its shape: the counts become a vector of transformed rates, a minimum
covariance determinant estimate gives the centre and spread of the bulk of each language
and source, and vectors whose squared Mahalanobis distance exceeds a chi-squared limit
are rejected. A text is never further off for being long. All of it is DataFrame expressions.

Null and empty texts have zero words and fail the fixed limits. Null languages and
sources form groups of their own. Every estimate is drawn towards that of its whole language: by half
for a source with ``weight`` usable rows, hardly for one with thousands. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.decisions import apply_decisions
from panelcast.llm.text import text_or_empty
from panelcast.session import broadcast_if_small, checkpointed

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["f_word", "f_symbols", "f_lines", "f_repeats", "f_length"]  # length last: see _distance
WHITE = " \t\n\x0b\x0c\r"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are compared by hash. Sorting the plain hashes shows whether any repeats, which
    most texts settle; only then are the positions of the repeats looked up.
    """
    def windows(words: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
            F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def repeated(ordered: Column) -> Column:
        return F.array_distinct(F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1)))

    def few(hashes: Column, values: Column) -> Column:
        return F.filter(F.transform(hashes, lambda h, i: F.when(F.array_contains(values, h), i)), F.isnotnull)

    def many(hashes: Column) -> Column:
        def neighbours(ordered: Column) -> Column:
            return F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"]) | (
                w["h"] == F.get(ordered, i + 1)["h"]))
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.sort_array(F.transform(_let(ordered, neighbours), lambda w: w["i"]))

    def covered(places: Column) -> Column:
        new_words = F.transform(places, lambda p, i: F.least(
            F.lit(3), F.coalesce(p - F.get(places, i - 1), F.lit(3))))
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        def places(values: Column) -> Column:
            return F.when(F.size(values) <= 8, few(hashes, values)).otherwise(many(hashes))
        found = _let(_let(_let(F.sort_array(hashes), repeated), places), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(found)

    return F.when(F.size(words) > 3, _let(windows(words), count)).otherwise(0)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words``."""
    text = text_or_empty(text_col)

    def counts(text: Column) -> Column:
        words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
        lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE)) != "")
        return F.struct(
            _let(words, lambda w: F.struct(
                F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                repeated_words(w).alias("repeats"))).alias("words"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            _let(lines, lambda x: F.struct(
                F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats"))).alias("lines"))

    found = docs.withColumn("_counts", _let(text, counts))
    return found.withColumns({
        "n_words": F.col("_counts.words.n").cast("long"),
        "word_chars": F.col("_counts.words.chars").cast("long"),
        "n_symbols": F.col("_counts.n_symbols").cast("long"),
        "n_lines": F.col("_counts.lines.n").cast("long"),
        "n_dup_lines": F.col("_counts.lines.repeats").cast("long"),
        "n_repeat_words": F.col("_counts.words.repeats").cast("long"),
    }).drop("_counts")


def shape_vector() -> dict[str, Column]:
    """Counts as rates, transformed so that ordinary texts are close to normally distributed."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "f_word": F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        "f_symbols": F.asin(F.sqrt(F.least(F.col("n_symbols") / n, F.lit(1.0)))),
        "f_lines": F.asin(F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))),
        "f_repeats": F.asin(F.sqrt(F.least(F.col("n_repeat_words") / n, F.lit(1.0)))),
        "f_length": F.log(n),
    }


def _moments() -> list[Column]:
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    return [F.avg(f).alias(f"m_{f}") for f in FEATURES] + [F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs]


def _factor(stats: DataFrame, floor: list[float]) -> DataFrame:
    """Cholesky factor of each group's covariance, with a floor on the diagonal for constant features."""
    lower: dict[tuple[int, int], Column] = {}
    for i, a in enumerate(FEATURES):
        for j in range(i + 1):
            rest = F.col(f"c_{FEATURES[j]}_{a}") + (F.lit(floor[i]) if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(F.greatest(rest, F.lit(floor[i]))) if i == j else rest / F.col(f"l_{j}_{j}")
            lower[i, j] = value
            stats = stats.withColumn(f"l_{i}_{j}", value)
    return stats.select("lang", "group", *[f"m_{f}" for f in FEATURES], *[f"l_{i}_{j}" for i, j in lower])


def shrunk(stats: DataFrame, weight: float) -> DataFrame:
    """Centre and covariance of every group, drawn towards those of its ``lang``: by half for ``weight`` rows."""
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]

    def mean(value: Column) -> Column:
        return F.sum(F.col("rows") * value) / F.sum("rows")

    def product(prefix: str, a: str, b: str) -> Column:
        return F.col(f"{prefix}_{a}") * F.col(f"{prefix}_{b}")

    whole = stats.groupBy("lang").agg(
        *[mean(F.col(f"m_{f}")).alias(f"w_{f}") for f in FEATURES],
        *[mean(F.col(f"c_{a}_{b}") + product("m", a, b)).alias(f"s_{a}_{b}") for a, b in pairs])
    own = F.col("rows") / (F.col("rows") + F.lit(weight))
    return stats.join(broadcast_if_small(checkpointed(whole)), "lang").select(
        "lang", "group", *[(own * F.col(f"m_{f}") + (1 - own) * F.col(f"w_{f}")).alias(f"m_{f}") for f in FEATURES],
        *[(own * F.col(f"c_{a}_{b}") + (1 - own) * (F.col(f"s_{a}_{b}") - product("w", a, b))).alias(f"c_{a}_{b}")
          for a, b in pairs])


def _distance(rows: DataFrame, name: str, long_is_far: bool = True) -> DataFrame:
    """Squared Mahalanobis distance by forward substitution.

    Without ``long_is_far`` it is the least distance of any text with the same rates and at
    most this length. The last term alone depends on the length, so it counts only for texts
    that are shorter than their rates suggest.
    """
    solved: list[str] = []
    for i, f in enumerate(FEATURES):
        rest = F.col(f) - F.col(f"m_{f}")
        for k, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(z)
        rows = rows.withColumn(f"_z{i}", rest / F.col(f"l_{i}_{i}"))
        solved.append(f"_z{i}")
    if not long_is_far:
        rows = rows.withColumn(solved[-1], F.least(F.col(solved[-1]), F.lit(0.0)))
    total = sum((F.col(z) * F.col(z) for z in solved[1:]), F.col(solved[0]) * F.col(solved[0]))
    return rows.withColumn(name, total).drop(*solved)


def covariance_estimates(
    vectors: DataFrame, share: float = 0.75, steps: int = 4, floor: tuple[float, ...] = (0.002, 0.002, 0.02, 0.02, 0.05),
    weight: float = 50.0,
) -> DataFrame:
    """Minimum covariance determinant estimate of every ``group`` of ``vectors``, which also have its ``lang``.

    Starts from medians and quartile ranges, which outliers hardly move. Each step keeps
    the ``share`` of rows closest to the current centre and re-estimates centre and
    covariance from them, which never raises the determinant. ``floor`` is the least
    variance per feature (a constant feature would make any deviation infinite); see ``shrunk`` for ``weight``.
    """
    spread = [F.percentile_approx(f, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f) for f in FEATURES]
    rows = F.count(F.lit(1)).alias("rows")
    start = vectors.groupBy("lang", "group").agg(rows, *spread)
    zero = F.lit(0.0)
    stats = start.select("lang", "group", "rows", *[F.col(f)[1].alias(f"m_{f}") for f in FEATURES], *[
        (F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, 2) if a == b else zero).alias(f"c_{a}_{b}")
        for i, a in enumerate(FEATURES) for b in FEATURES[i:]])
    current = checkpointed(_factor(shrunk(checkpointed(stats), weight), list(floor)))
    for _ in range(steps):
        near = _distance(vectors.join(broadcast_if_small(current), ["lang", "group"]), "d2").select("lang", "group", "d2", *FEATURES)
        cut = near.groupBy("group").agg(F.percentile_approx("d2", share, 1000).alias("cut"))
        stats = near.join(broadcast_if_small(checkpointed(cut)), "group").where("d2 <= cut").groupBy(
            "lang", "group").agg(rows, *_moments())
        current = checkpointed(_factor(shrunk(checkpointed(stats), weight), list(floor)))
    # the closest rows understate the spread: scale so that the median distance is the chi-squared median
    scale = _distance(vectors.join(broadcast_if_small(current), ["lang", "group"]), "d2").groupBy("lang").agg(
        F.percentile_approx("d2", 0.5, 1000).alias("median_d2"))
    return current.join(scale, "lang").drop("lang").withColumn("scale", F.greatest(F.col("median_d2") / 4.351, F.lit(1.0)))


def judge(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    min_words: int = 50, max_repeat_percent: int = 50, limit: float = 60.0, weight: float = 50.0,
) -> DataFrame:
    """One row per document: ``id``, ``digest`` of the text, the counts, ``base_failed``, ``distance``, ``kept``.

    ``limit`` is the largest accepted squared distance. For five normal features a value
    above 60 is a one in 10^11 event, so only texts of a clearly different make are rejected.
    """
    lang = F.to_json(F.struct(F.col(lang_col).alias("lang")))
    group = F.to_json(F.struct(F.col(lang_col).alias("lang"), F.col(source_col).alias("source")))
    text = text_or_empty(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("digest"), lang.alias("lang"),
                       group.alias("group"), text.alias("text"))
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = checkpointed(text_counts(rows).drop("text").withColumn("base_failed", base_failed))
    shaped = counted.withColumns(shape_vector())
    usable = shaped.where("not base_failed").select("lang", "group", *FEATURES)
    estimates = checkpointed(covariance_estimates(checkpointed(usable), weight=weight))
    judged = _distance(shaped.join(broadcast_if_small(estimates), "group", "left"), "d2", long_is_far=False)
    distance = F.col("d2") / F.col("scale")
    return judged.select("id", "digest", *COUNTS, "base_failed", distance.alias("distance"), (
        ~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(True))).alias("kept"))


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules."""
    return apply_decisions(docs, judge(docs, id_col, text_col, **options), id_col, text_col)
