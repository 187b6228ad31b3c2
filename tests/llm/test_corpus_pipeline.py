"""What the whole preparation of a corpus keeps, cuts and packs."""

import os

import numpy as np

import corpus_pipeline


def test_pipeline_keeps_one_of_each_good_text(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(5)
    # made-up texts of random words
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(rng.integers(60, 200))) for _ in range(40)]
    texts[7] = " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(3000))  # fills more than one sequence
    texts += [texts[0], texts[1], texts[7] + " more", "too short", "again and again " * 50, "", None]
    rows = [(i, text, "en", "a", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()

    # of equal texts the larger id stays, of similar ones either; bad, empty and null texts go
    assert set(pieces["doc_id"]) - {7, 42} == set(range(2, 40)) - {7} | {40, 41}
    assert len(set(pieces["doc_id"]) & {7, 42}) == 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, own in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("piece")["ids"]), dtype="<u4").tolist()
        assert ids == [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 0]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048
