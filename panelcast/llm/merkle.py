"""A manifest of hashes that proves which documents a dataset holds.

Every document is a leaf: a hash of its fields. Leaves of one group, in order of their ids, are hashed in pairs,
level by level, up to the group's root; the roots of the groups, in order of the groups, give the root of
the dataset in the same way. The last node of a level may be alone; it is then hashed by itself.

Trees are built by time-forward processing. Nodes are labelled by level and place. Each node sends
its digest to its parent through a priority queue ordered by label, so a parent finds the digests of its
children at the front when its turn comes. A second sweep in reverse order sends every
node what its proof has in common with its parent's. Inside a subtree of at most ``height`` levels
the queue is a heap; between subtrees it is Spark's sorted shuffle. So no task holds
more than one subtree, however many documents a group has.

A step of a proof is the text that is hashed, with ``*`` in place of the digest so far.

Null groups are a group of their own, ordered first. Null fields differ from empty ones. Repeated rows are leaves of their
own, next to each other. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.ordering import numbered
from panelcast.session import checkpointed

HEIGHT = 9
NODE = "tree string, place long, nodes long, digest string"


def record_digest(*fields: str | Column) -> Column:
    """Hash of a record: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(digest: str | Column, proof: str | Column) -> Column:
    """The root that a leaf's digest leads to by the steps of a proof."""
    digest, proof = (F.col(c) if isinstance(c, str) else c for c in (digest, proof))
    return F.aggregate(proof, digest, lambda so_far, step: F.sha2(F.replace(step, F.lit("*"), so_far), 256))


def siblings(proof: str | Column) -> Column:
    """The digests in a proof, joined from leaf to root."""
    return F.replace(F.array_join(proof, ""), F.lit("*"), F.lit(""))


def sweep_up(digests: Sequence[str], levels: int) -> tuple[str, list[tuple[int, int, str, str]]]:
    """The digest ``levels`` above some neighbouring nodes, and every pair on the way (level, place, left, right)."""
    queue = [(0, place, digest) for place, digest in enumerate(digests)]  # in order, hence a heap
    pairs = []
    while queue[0][0] < levels:
        level, place, left = heapq.heappop(queue)
        right = heapq.heappop(queue)[2] if queue and queue[0][:2] == (level, place + 1) else ""
        heapq.heappush(queue, (level + 1, place // 2, sha256((left + right).encode()).hexdigest()))
        pairs.append((level, place, left, right))
    return queue[0][2], pairs


def sweep_down(pairs: Sequence[tuple[int, int, str, str]], levels: int, above: list[str]) -> list[list[str]]:
    """The proof of every leaf of a subtree, from the pairs of the way up and the proof of its top."""
    queue = [(-levels, 0, above)]
    for level, place, left, right in reversed(pairs):
        proof = heapq.heappop(queue)[2]
        if right:
            heapq.heappush(queue, (-level, -place - 1, [left + "*", *proof]))
        heapq.heappush(queue, (-level, -place, ["*" + right, *proof]))
    return [proof for _, _, proof in sorted(queue, key=lambda entry: -entry[1])]


def _in_order(table: pa.Table, height: int) -> tuple[pa.Table, list[str], int]:
    """The nodes of a subtree by place, their digests, and the levels up to its top (fewer than ``height`` in a small tree)."""
    table = table.sort_by("place")
    return table, table["digest"].to_pylist(), min(height, (table["nodes"][0].as_py() - 1).bit_length())


def _ascend(nodes: DataFrame, height: int) -> list[DataFrame]:
    """The nodes of every tree, then those ``height`` levels higher, and so on up to the roots."""
    def top(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, digests, levels = _in_order(table, height)
        nodes_above = -(-table["nodes"][0].as_py() // (1 << height))
        return pa.table({"tree": pa.array([key[0].as_py()], pa.string()), "place": [key[1].as_py()],
                         "nodes": [nodes_above], "digest": [sweep_up(digests, levels)[0]]})

    stages = [nodes]
    while len(stages) == 1 or not stages[-1].where("nodes > 1").isEmpty():
        nodes = stages[-1].select("tree", "place", "nodes", "digest")
        stages.append(checkpointed(nodes.groupBy("tree", _subtree(height)).applyInArrow(top, NODE)))
    return stages


def _subtree(height: int) -> Column:
    return F.shiftright("place", height).alias("subtree")


def _prover(names: list[str], height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def prove(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows, digests, levels = _in_order(rows, height)
        proofs = sweep_down(sweep_up(digests, levels)[1], levels, tops["proof"][0].as_py())
        rows = rows.append_column("proof", pa.array(proofs, pa.list_(pa.string())))
        return rows.append_column("subroot", pa.array([tops["subroot"][0].as_py()] * len(rows), pa.string())).select(names)

    return prove


def _descend(stages: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The first stage's rows with their proofs; ``above`` holds ``tree``, ``place``, ``proof`` and ``subroot`` of the last one's."""
    for nodes in reversed(stages[:-1]):
        schema = T.StructType([*nodes.schema.fields, above.schema["proof"], above.schema["subroot"]])
        tops = above.groupBy("tree", F.col("place").alias("subtree"))
        above = nodes.groupBy("tree", _subtree(height)).cogroup(tops).applyInArrow(_prover(schema.names, height), schema)
    return above


def _forest(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree``, ``place``, ``digest``, ...) with ``nodes``, the number of leaves of their tree."""
    return leaves.join(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("nodes")), "tree")


def manifest(leaves: DataFrame, group: str = "lang", order: str = "doc_id", digest: str = "leaf",
             height: int = HEIGHT) -> DataFrame:
    """``leaves`` with ``subroot`` (the root of the row's group), ``root`` and ``proof``.

    ``leaves`` is a small table with one row per document: its group, its id and its digest (see
    ``record_digest``). Other columns are passed on.
    ``height`` sets how many levels one task handles at a time.
    """
    # null comes before every group
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    stages = _ascend(_forest(numbered(rows, "tree", "order", "digest")), height)
    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    upper = _ascend(_forest(numbered(subroots, "tree", "group")), height)
    root = upper[-1].first()
    if root is None:
        return leaves.select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("subroot", "string"), ("root", "string"), ("proof", "array<string>"))])
    top = upper[-1].select("tree", "place", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"))
    tops = _descend(upper, top, height).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"))
    return _descend(stages, tops, height).select("row.*", "subroot", F.lit(root["digest"]).alias("root"), "proof")
