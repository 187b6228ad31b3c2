"""The corpus operators on small made-up tables, against plain Python versions."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import exact_dedup, mixing, packing, quality_rules, repeated_passages, simhash, tokens

# made-up texts: null, empty, white space only, repeats, symbols, several scripts
SENTENCE = "The quick brown fox jumps over the lazy dog near the old river bank today."
TEXTS = [None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c a b c", SENTENCE, SENTENCE, SENTENCE.upper(),
         "one <|endoftext|> two<|endoftext|>", "<|endoftext|",          SENTENCE + " Extra.", "x" * 5000, "é漢字 🙂 " * 40, "### $$$ ***\n### $$$ ***\nlast", (SENTENCE + "\n") * 30]
SCHEMA = "doc_id long, text string, lang string, source string, digest int, id string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, [None, "en"][i % 2], [None, "a", "b"][i % 3], i, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)  # one row is delivered twice


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, nothing):
    got = exact_dedup.duplicate_groups(docs).collect()
    assert len(got) == len(TEXTS) + 1
    groups = {}
    for i, text in [*enumerate(TEXTS), (7, TEXTS[7])]:
        groups.setdefault(text or "", []).append(i)
    for row in got:
        group = next(g for g in groups.values() if row.id in g)
        assert (row.keep_id, row.group_size) == (max(group), len(group))
    assert sum(row.kept for row in got) == len(groups)
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    assert exact_dedup.duplicate_groups(nothing).count() == 0


def test_texts_that_share_a_digest_stay_apart(docs):
    weak = exact_dedup.duplicate_groups(docs, digest=lambda text: F.substring(exact_dedup.sha256(text), 1, 1))
    columns = ["id", "keep_id", "group_size", "kept"]
    assert sorted(map(tuple, weak.select(columns).collect())) == sorted(
        map(tuple, exact_dedup.duplicate_groups(docs).select(columns).collect()))


def test_text_counts(docs):
    for row in quality_rules.text_counts(docs.select("text")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        places = {}
        for i in range(len(words) - 2):
            places.setdefault(tuple(words[i:i + 3]), []).append(i)
        repeated = {j for found in places.values() if len(found) > 1 for i in found for j in (i, i + 1, i + 2)}
        lines = [line for line in (row.text or "").split("\n") if line.strip(quality_rules.WHITE)]
        assert [row[c] for c in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", row.text or "")),
            len(lines) - len(set(lines)), len(repeated)]


def test_quality_rules_reject_a_different_make(spark, nothing):
    rng = np.random.default_rng(0)
    # made-up texts of random words; every fortieth is full of symbols
    texts = [" ".join("".join(rng.choice(list("abcdefg"), 5)) + ("***" if i % 40 == 0 else "") for _ in range(rng.integers(60, 200)))
             for i in range(400)]
    table = spark.createDataFrame([(i, text, "en", None) for i, text in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    dropped = {row.id for row in quality_rules.judge(table).collect() if not row.kept}
    assert dropped == set(range(0, 400, 40))
    assert quality_rules.keep_good(table).columns == table.columns
    assert quality_rules.judge(nothing).count() == 0


def test_long_texts_pass_the_quality_rules(spark):
    rng = np.random.default_rng(2)

    def text(lines):  # made-up lines of random words; one line in fifty is a repeated heading
        return "\n".join("Notes and sources" if i % 50 == 49 else " ".join(map(str, rng.integers(10 ** 4, 10 ** 5, 10)))
                         for i in range(lines))
    texts = [text(n) for n in [*rng.integers(8, 60, 300), 2000, 10_000]]
    texts.append("\n".join([*texts[0].split("\n")[:6], *["Page"] * 60]))  # nearly all lines are the same
    table = spark.createDataFrame([(i, text, "en", "a") for i, text in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    assert {row.id for row in quality_rules.judge(table).collect() if not row.kept} == {302}


def test_small_sources_are_judged_by_their_language(spark):
    rng = np.random.default_rng(4)
    # made-up texts of random words; the small sources hold one ordinary text each, and one holds a text full of symbols
    texts = [" ".join("".join(rng.choice(list("abcdefg"), 5)) + ("***" if i == 305 else "") for _ in range(rng.integers(60, 200)))
             for i in range(306)]
    table = spark.createDataFrame([(i, text, "en", "large" if i < 300 else f"small {i}") for i, text in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string")
    assert {row.id for row in quality_rules.judge(table).collect() if not row.kept} == {305}


def test_digest_state_goes_on_where_it_stopped(spark, tmp_path):
    arrivals, state = str(tmp_path / "arrivals"), str(tmp_path / "state")
    schema = "digest string, id long, locator long"
    found = []
    for rows in ([("a", 1, 10), ("b", 2, 11), ("a", 3, 12)], [("a", 2, 13), ("b", 9, 14), ("c", 4, 15)]):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(arrivals)
        stream = spark.readStream.schema(schema).parquet(arrivals)
        found.append({tuple(row) for row in exact_dedup.digest_state(stream, state).collect()})
    assert found == [{("a", 3, 12, 2), ("b", 2, 11, 1)}, {("a", 3, 12, 3), ("b", 9, 14, 2), ("c", 4, 15, 1)}]


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, "word " * (i % 50), "abcd"[min(i % 9, 3)]) for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    assert got["copies"].between(0, 3).all()
    taken = (got["size"] * got["copies"]).groupby(got["target"]).sum()
    assert len(taken) == 4 and (abs(taken - taken.index) < 60).all()
    assert abs(taken.sum() - got["size"].sum()) < 200
    for _, source in got.groupby("target"):  # longer documents are likelier to get the extra copy
        extra = source["copies"] > source["copies"].min()
        assert extra.all() or not extra.any() or source["size"][extra].mean() > 1.1 * source["size"][~extra].mean()
    assert mixing.mix(docs).count() == len(TEXTS) + 1
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix(nothing).count() == 0


def test_packing_is_no_worse_than_best_fit():
    rng = np.random.default_rng(1)
    for _ in range(100):
        capacity = int(rng.choice([7, 20, 50]))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 60)).tolist()
        room = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, left in enumerate(room) if left >= length]
            if fits:
                room[min(fits, key=room.__getitem__)] -= length
            else:
                room.append(capacity - length)
        counts = {length: lengths.count(length) for length in lengths}
        places, filled = packing.plan(counts, capacity), {}
        for length, n in counts.items():
            for rank in range(n):
                first, sequence, each, offset = places[length][np.searchsorted(places[length][:, 0], rank, side="right") - 1]
                inside = rank - first
                filled.setdefault(sequence + inside // each, []).append((offset + inside % each * length, length))
        for pieces in filled.values():
            ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
            assert [start for start, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= capacity
        assert len(filled) <= len(room)


def test_pieces_hold_the_tokenizer_ids(docs, nothing):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    pieces = tokens.token_pieces(docs, file, capacity=64).toPandas().drop_duplicates(["id", "piece"])
    for doc_id, text in enumerate(TEXTS):
        own = pieces[pieces["id"] == doc_id].sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert (own["length"].iloc[1:] == 64).all() and own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert packing.pack(tokens.token_pieces(nothing, file)).count() == 0


def test_near_duplicates(spark, docs, nothing):
    rows = simhash.near_duplicates(docs).toPandas()
    prints = rows["fingerprint"].to_numpy().view(np.uint64)
    label = rows["id"].to_numpy().copy()
    for _ in label:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
        label = np.where(near, label[None, :], label.max()).min(axis=1)
    assert (label == rows["component_id"]).all()
    assert simhash.drop_near_duplicates(docs).count() == len(set(label))
    assert simhash.near_duplicates(nothing).count() == 0


def test_dense_clusters_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 20)
    points = [sum(1 << 5 * i for i in range(10) if n >> i & 1) for n in range(1024)]
    links = simhash.link(spark.createDataFrame([(p,) for p in points], "fingerprint long"))
    from panelcast.llm.components import connected_components

    assert {(r.node, r.component) for r in connected_components(links).collect()} == {(p, 0) for p in points}


def check_repeats(table, texts):
    """Compare with a direct search for every string of 50 bytes."""
    first = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        for at in range(len(data) - 49):
            first.setdefault(data[at:at + 50], i)
    got = {row.id: row for row in repeated_passages.remove_repeats(table).collect()}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = {j for at in range(len(data) - 49) if first[data[at:at + 50]] < i for j in range(at, at + 50)}
        kept = bytes(b for j, b in enumerate(data) if j not in gone)
        assert hashlib.sha256(got[i].kept).digest() == hashlib.sha256(kept).digest()
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(j - 1 not in gone for j in gone))


def test_repeated_passages(docs, nothing):
    check_repeats(docs, TEXTS)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_passage_that_many_documents_share(spark):
    rng = np.random.default_rng(1)
    # made-up words around one passage, cut at different places
    texts = [" ".join(map(str, rng.integers(0, 10 ** 6, i % 13))) + (SENTENCE * 3)[i % 7:200 - i % 5] + str(i) * (i % 40)
             for i in range(300)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)


def test_transform_columns_keep_suffixes_sorted():
    rng = np.random.default_rng(3)
    columns = rng.integers(0, 2, (60, 25)).astype(np.uint8)
    suffixes, common = np.arange(60), np.zeros(60, dtype=np.uint16)
    for column in range(24, -1, -1):
        order, common = repeated_passages.insert_column(columns[suffixes, column], common)
        suffixes = suffixes[order]
        strings = [bytes(columns[row, column:]) for row in suffixes]
        assert strings == sorted(strings)
        assert common.tolist() == [0, *(len(os.path.commonprefix(pair)) for pair in zip(strings, strings[1:]))]


@pytest.mark.parametrize("common", [0, 10_000])
def test_common_anchor_between_different_words(spark, monkeypatch, common):
    monkeypatch.setattr(repeated_passages, "COMMON", common)
    rng = np.random.default_rng(2)
    # made-up: one phrase everywhere, with few choices of what stands beside it, so that strings repeat now and then
    sides = ["".join(rng.choice(list("abc"), 30)) for _ in range(12)]
    texts = ["".join(sides[rng.integers(12)][:rng.integers(31)] + " a phrase found all over the place " + sides[rng.integers(12)]
                     for _ in range(rng.integers(1, 5))) for _ in range(150)]
    check_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), texts)
