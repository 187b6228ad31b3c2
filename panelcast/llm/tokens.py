"""Token ids of whole texts, cut into pieces that fit a sequence."""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.text import text_or_empty

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "id long, piece int, start long, length long, ids binary"


def _byte_of() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str):
    """An encoder for the byte-level BPE vocabulary with this JSON text; once per Python process.

    Ids follow the order of the merges in these vocabularies, so they serve as merge ranks.
    Where a text spells out one of the vocabulary's added tokens, it gets that token's id.
    """
    import tiktoken

    model, byte_of = json.loads(vocabulary), _byte_of()
    special = {token["content"]: token["id"] for token in model.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every document's ids, followed by ``end_id``, in pieces of at most ``capacity``.

    Only documents longer than ``capacity`` are cut; their first piece takes what doesn't
    fill a whole piece. ``ids`` holds little-endian unsigned 32-bit integers. Null texts count as
    empty and give one piece with ``end_id`` alone. Rows that share an id are kept apart by their text only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode_to_numpy
        end = int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text, allowed_special="all").astype("<u4").tobytes() + end
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                if len(rows) >= 4000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    return docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text")).mapInArrow(cut, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["id", "piece", "start", "length", "ids"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
