"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

The rows of a source are leaves in id order. Every 16 neighbours are hashed to one parent until one
digest is left, and the digests of all sources are hashed to the root in the same way. A source of any
size is cut into superblocks of 4,096 leaves, three levels deep. First each superblock sends up only its
head, and the levels above are built from the heads in the same manner. Then the superblock's leaves
meet the outer nodes that they need, one short row, in a cogroup that finishes the proofs and folds the
rows as found today up to the root. No task holds more than one superblock.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.operators.ordering import with_row_index
from rankmart.session import stored

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT**BLOCK_LEVELS

#: What is hashed with a node to give its parent: the digests on its left and on its right, each in a row.
_STEPS = "array<struct<left:string,right:string>>"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 over the values of a row: each as its byte count, a colon and its text, or ``-`` if NULL."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _levels(block: int, size: int) -> int:
    """Levels to reduce in a block. Only the first block of a tree may be its last, and then ends at one node."""
    levels = 0
    while levels < BLOCK_LEVELS and (block or FANOUT**levels < size):
        levels += 1
    return levels


def _reduce(digests: list[str], levels: int) -> list[list[str]]:
    """The nodes of a block, level by level."""
    out = [digests]
    for _ in range(levels):
        below = out[-1]
        out.append([_hash("".join(below[i : i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return out


def _steps(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What leads from a node at the bottom of a block to its head."""
    steps = []
    for nodes in levels[:-1]:
        first = place - place % FANOUT
        steps.append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + FANOUT])))
        place //= FANOUT
    return steps


def _fold(digest: str, steps: Sequence[tuple[str, str]]) -> str:
    for left, right in steps:
        digest = _hash(left + digest + right)
    return digest


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("pos") / BLOCK))


def _heads(nodes: DataFrame) -> DataFrame:
    """One node ``(tree, pos, digest)`` for every block of nodes."""

    def reduce(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        digests = rows.sort_values("pos")["digest"].tolist()
        return pd.DataFrame({"tree": [key[0]], "pos": [key[1]], "digest": _reduce(digests, _levels(key[1], len(rows)))[-1]})

    return stored(_blocks(nodes.select("tree", "pos", "digest")).groupBy("tree", "block").applyInPandas(reduce, "tree string, pos long, digest string"), "heads")


def _way_up(nodes: DataFrame) -> DataFrame:
    """The steps from every node to the top of its tree: ``(tree, pos, steps, top)``."""
    if nodes.where("pos > 0").isEmpty():
        return nodes.select("tree", "pos", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("top"))

    def finish(key: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        levels = _reduce(rows["digest"].tolist(), _levels(key[1], len(rows)))
        above = [(s["left"], s["right"]) for s in outer["steps"][0]]
        steps = [[{"left": a, "right": b} for a, b in _steps(levels, i) + above] for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "pos": rows["pos"], "steps": steps, "top": outer["top"][0]})

    outer = _way_up(_heads(nodes)).withColumnRenamed("pos", "block")
    inner = _blocks(nodes.select("tree", "pos", "digest"))
    return stored(
        inner.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, f"tree string, pos long, steps {_STEPS}, top string"), "steps"
    )


def audit_documents(
    docs: DataFrame, found: Column | None = None, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), source: str = "source"
) -> DataFrame:
    """Prove every document against the manifest of all of them.

    The first of ``columns`` is the id that orders the leaves, the last one the content. ``found`` is that
    content as found at the time of the audit (default: unchanged). Output, one row per input row: the id,
    ``leaf``, ``subroot`` (of its source), ``root``, ``proof`` (the siblings' digests on the way up in a row,
    left to right), ``folded_root`` (the root as it follows from the content found and the proof) and
    ``verified``, whether both roots agree. NULL values, a NULL source included, are values of their own;
    repeated rows are leaves side by side. An empty table gives no rows.
    """
    key, kept = columns[0], [F.col(c) for c in columns]
    # The first character puts a missing source before every other one, an empty one included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    seen = row_digest([*kept[:-1], kept[-1] if found is None else found])
    rows = stored(docs.select(tree.alias("tree"), F.col(key).alias("id"), row_digest(kept).alias("digest"), seen.alias("found"), F.monotonically_increasing_id().alias("row")), "leaves")
    leaves = with_row_index(rows, [F.col("id"), F.col("digest"), F.col("row")], "pos", ["tree"])

    inner = _way_up(_heads(leaves))
    sources = with_row_index(inner.where("pos = 0").select(F.col("tree").alias("name"), F.col("top").alias("digest")), [F.col("name")], "pos")
    sources = stored(sources.withColumn("tree", F.lit("")), "sources")
    upper = _way_up(sources).select("pos", F.col("steps").alias("upper"), F.col("top").alias("root")).join(sources.select("pos", F.col("name").alias("tree")), "pos").drop("pos")
    outer = inner.join(upper, "tree").select("tree", F.col("pos").alias("block"), F.concat("steps", "upper").alias("steps"), F.col("top").alias("subroot"), "root")

    def finish(place: tuple, rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        levels = _reduce(rows["digest"].tolist(), _levels(place[1], len(rows)))
        above, root = [(s["left"], s["right"]) for s in outer["steps"][0]], outer["root"][0]
        rest = "".join(left + right for left, right in above)
        proofs, folded = [], []
        for i, digest in enumerate(rows["found"]):
            steps = _steps(levels, i)
            proofs.append("".join(left + right for left, right in steps) + rest)
            folded.append(_fold(digest, steps + above))
        out = pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "subroot": outer["subroot"][0], "root": root, "proof": proofs, "folded_root": folded})
        return out.assign(verified=out["folded_root"] == root)

    schema = f"id {dict(docs.dtypes)[key]}, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    return _blocks(leaves).drop("row").groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish, schema).withColumnRenamed("id", key)
