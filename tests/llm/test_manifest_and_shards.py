"""Periodic runs, the Merkle manifest and shards on small made-up tables, against plain Python versions."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import merkle, periodic_runs, sharding

# made-up texts: null, empty, white space only, one word, repeats within and across texts, several scripts
TEXTS = [None, "", " \n\t ", "one", "no no no no no no", "a b a b a b a b", "a b a b a b a", "x y z " * 9 + "end",
         "go on go on", "é 漢字 🙂 " * 5, "a b a b a b a b", ("la " * 7 + "li ") * 6, "word " * 3000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, place string, tree string, digest int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en", "de", ""][i % 4], [None, "a"][i % 2], i or None, "clash", None, i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)  # one row is delivered twice


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def runs_by_comparing(words):
    """Every run of a list of words, by comparing all words at every distance."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            stretch = words[start:start + length]
            if at > start and length >= max(6, 4 * period) and not any(
                    all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period)):
                found.add((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_a_table(docs, nothing):
    rows = periodic_runs.collapse_runs(docs).collect()
    assert sorted(row.id for row in rows) == sorted([*range(len(TEXTS)), 5])
    for row in rows:
        words = (TEXTS[row.id] or "").encode().split()
        runs = runs_by_comparing(words) if row.id != 12 else [(0, 3000, 1)]
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.collapse_runs(nothing).count() == 0


def test_runs_of_random_texts():
    """Texts over few words, searched in batches as the operator does."""
    draw = random.Random(7)
    for _ in range(400):
        texts = []
        for _ in range(draw.randint(1, 4)):
            words, letters = [], draw.choice([1, 2, 3, 5])
            while draw.random() < 0.8:
                unit = [b"%d" % draw.randrange(letters) for _ in range(draw.randint(1, 9))]
                words += (unit * draw.randint(1, 7))[:draw.randint(1, 60)]
            texts.append(words)
        for row, words in zip(periodic_runs._search(list(range(len(texts))), texts).to_pylist(), texts):
            assert [tuple(run.values()) for run in row["runs"]] == runs_by_comparing(words)


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree_by_levels(nodes):
    """Root of a list of digests, and for every one its siblings from leaf to root."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(places):
            siblings[leaf] += nodes[place ^ 1:(place ^ 1) + 1]
        places = [place // 2 for place in places]
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def check_manifest(rows, leaves):
    """``leaves``: (lang, id, digest). Compares every row with a tree built level by level."""
    groups = {}
    for lang, doc_id, digest in sorted(leaves, key=lambda leaf: (leaf[0] is not None, (leaf[0] or "").encode(), leaf[1])):
        groups.setdefault(lang, []).append((doc_id, digest))
    trees = {lang: tree_by_levels([digest for _, digest in nodes]) for lang, nodes in groups.items()}
    root, upper = tree_by_levels([subroot for subroot, _ in trees.values()])
    want = []
    for (lang, nodes), above in zip(groups.items(), upper):
        want += [(doc_id, digest, trees[lang][0], root, "".join(mine + above)) for (doc_id, digest), mine in zip(nodes, trees[lang][1])]
    assert sorted(tuple(row)[:5] for row in rows) == sorted(want)
    assert all(row.folded == root for row in rows)


@pytest.mark.parametrize("height", [1, 2, 9])
def test_manifest_equals_a_tree_built_level_by_level(spark, height):
    leaves = [(lang, i, sha(str(i))) for lang, n in ((None, 1), ("", 2), ("de", 13), ("é", 3), ("z", 1)) for i in range(n)]
    leaves.append(("de", 4, sha("4")))  # a repeated row
    found = merkle.manifest(spark.createDataFrame(leaves, "lang string, doc_id long, leaf string"), height=height)
    check_manifest(found.select("doc_id", "leaf", "subroot", "root", merkle.siblings("proof"),
                                merkle.folded("leaf", "proof").alias("folded")).collect(), leaves)


def test_manifest_of_documents(docs, nothing):
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    leaves = docs.withColumn("leaf", merkle.record_digest(*fields)).drop("text")
    want = {row.doc_id: sha(*["-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in fields]) for row in docs.collect()}
    rows = merkle.manifest(leaves).select("doc_id", "leaf", "subroot", "root", merkle.siblings("proof"),
                                          merkle.folded("leaf", "proof").alias("folded"), "lang", "place").collect()
    assert all(row.leaf == want[row.doc_id] and row.place == "clash" for row in rows)
    check_manifest(rows, [(row.lang, row.doc_id, row.leaf) for row in rows])
    forged = merkle.manifest(leaves).where(merkle.folded(F.sha2(F.lit("forged"), 256), "proof") == F.col("root"))
    assert forged.isEmpty()
    assert merkle.manifest(leaves.where("false")).count() == 0


def test_shards(spark, docs, nothing):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert sorted(row.id for row in rows) == sorted([*range(len(TEXTS)), 5])
    shard_of, slots = {}, {}
    for row in rows:
        text = TEXTS[row.id] or ""
        assert row.size == len(text.encode()) + 1
        assert shard_of.setdefault(text, row.shard) == row.shard
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    assert sharding.assign_shards(nothing).count() == 0


@pytest.mark.parametrize("units", [4, 1 << 14])
def test_shards_are_nearly_equal(spark, monkeypatch, units):
    """With few units most texts are dealt in bundles."""
    monkeypatch.setattr(sharding, "UNITS", units * 50)
    draw = random.Random(3)
    sizes = [draw.randint(1, 40) for _ in range(3000)] + [2000] * 5
    docs = spark.createDataFrame([(i, chr(97 + i % 26) * size + str(i)) for i, size in enumerate(sizes)], "doc_id long, text string")
    loads = [row.load for row in sharding.assign_shards(docs, 4).groupBy("shard").agg(F.sum("size").alias("load")).collect()]
    assert len(loads) == 4 and max(loads) - min(loads) <= sum(loads) / (units * 25) + 50


def test_least_loaded_equals_trying_every_shard():
    draw = random.Random(5)
    sizes = [(i, draw.randint(1, 99)) for i in range(200)]
    loads, want = [0] * 5, {}
    for key, size in sorted(sizes, key=lambda pair: (-pair[1], pair[0])):
        want[key] = min(range(5), key=lambda shard: (loads[shard], shard))
        loads[want[key]] += size
    assert dict(sharding.least_loaded(sizes, 5)) == want
