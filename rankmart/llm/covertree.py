"""Embedding near-duplicates: an exact similarity join by dual traversal of cover trees.

Vectors are scaled to length 1, where a cosine of c is a distance of sqrt(2 - 2c). They are dealt to
blocks of bounded size, near ones together. Each block has a cover tree: levels of centres with
halving radii, every centre of a level being one of the next level too, and each node knowing how far
its farthest vector is. Two trees are descended together. A pair of nodes goes on only if their
distance, less both covering radii, is within the threshold, so no linked pair is ever lost.

Whole blocks are ruled out the same way before they are paired. Of the links found in a pair of blocks,
each vector returns its number and one link to the smallest vector that it reaches there, which is
enough for the components, so large groups of copies are never written out as pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators.graph import connected_components
from rankmart.session import work_path
from rankmart.sources.tables import read_table

#: Vectors per block, about.
BLOCK = 4096
#: Vectors, taken in the order of their hashed ids, from which the anchors of blocks are chosen, and their number.
ANCHOR_SAMPLE, ANCHORS = 4096, 64
RADII = (1.0, 0.5, 0.25, 0.125)
_SLACK = 1e-9


def far_apart(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` vectors, each as far as possible from those before it."""
    chosen, nearest = [0], np.linalg.norm(vectors - vectors[0], axis=1)
    while len(chosen) < min(count, len(vectors)) and nearest.max() > _SLACK:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(vectors - vectors[chosen[-1]], axis=1))
    return vectors[chosen]


def _cover(vectors: np.ndarray, group: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, float]]:
    """Split a group into parts: each takes the first vector left as its centre, and all left within the radius.
    Yields the parts, centre first, and the distance of their farthest vector."""
    own, left = vectors[group], np.ones(len(group), bool)
    for begin in range(0, len(group), 256):
        others = np.flatnonzero(left)
        centres = others[np.searchsorted(others, begin) : np.searchsorted(others, begin + 256)]
        apart = np.sqrt(np.maximum(0, 2 - 2 * (own[centres] @ own[others].T)))
        for centre, distance in zip(centres, apart):
            if left[centre]:
                near = (distance <= radius) & left[others]
                near[np.searchsorted(others, centre)] = False
                part = others[near]
                left[part] = left[centre] = False
                yield group[np.append(centre, part)], distance[near].max(initial=0)


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """An order of the vectors, and the levels of their tree: each node's centre (its place in that order), covering
    radius and first child, with one more entry at the end. The children of the last level are vectors."""
    groups = [np.arange(len(vectors))]
    levels = []
    for radius in RADII:
        parts, covers, first = [], [], [0]
        for group in groups:
            # The parent's centre comes first in its group, so levels are nested.
            for part, cover in [(group, 0.0)] if len(group) == 1 else _cover(vectors, group, radius):
                parts.append(part)
                covers.append(cover)
            first.append(len(parts))
        levels.append(([part[0] for part in parts], covers, first))
        groups = parts
    order = np.concatenate(groups)
    place = np.argsort(order)
    ends = np.cumsum([0, *map(len, groups)])
    below = [np.array(level[2]) for level in levels[1:]] + [ends]
    return order, [(place[c], np.array(r), b) for (c, r, _), b in zip(levels, below)]


def _expand(i: np.ndarray, j: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of each pair of nodes."""
    na, nb = a[i + 1] - a[i], b[j + 1] - b[j]
    pair = np.repeat(np.arange(len(i)), na * nb)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(na * nb) - na * nb, na * nb)
    return a[i][pair] + at // nb[pair], b[j][pair] + at % nb[pair]


def _near(left: tuple, right: tuple, i: np.ndarray, j: np.ndarray, level: int, reach: float) -> np.ndarray:
    """Which pairs of nodes (i, j) of a level may hold vectors within reach of each other."""
    (x, x_levels), (y, y_levels) = left, right
    keep = [np.zeros(0, bool)]
    for at in range(0, len(i), 100_000):
        s = slice(at, at + 100_000)
        distance = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nd->n", x[x_levels[level][0][i[s]]], y[y_levels[level][0][j[s]]])))
        keep.append(distance <= x_levels[level][1][i[s]] + y_levels[level][1][j[s]] + reach)
    return np.concatenate(keep)


def _top_pairs(left: tuple, right: tuple, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of top nodes that may meet, with a margin for single precision. Nodes that hold a single vector are
    compared together, with one bound for all."""
    sides = []
    for vectors, levels in (left, right):
        order = np.argsort(levels[0][1], kind="stable")
        sides.append((order, levels[0][1][order], vectors[levels[0][0][order]].astype(np.float32)))
    (x_order, x_cover, x), (y_order, y_cover, y) = sides
    for a in range(0, len(x), 512):
        for b in range(0, len(y), 1024):
            r, s = x_cover[a : a + 512], y_cover[b : b + 1024]
            bound = np.array(reach) if r[-1] + s[-1] == 0 else r[:, None] + s + reach
            at = np.flatnonzero(x[a : a + 512] @ y[b : b + 1024].T >= (1 - np.minimum(bound, 2) ** 2 / 2 - 1e-5).astype(np.float32))
            i, j = np.divmod(at, len(s))
            yield x_order[a + i], y_order[b + j]


def linked_pairs(left: tuple, right: tuple, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Descend two trees, each given as (vectors in tree order, levels); yields pairs of linked vectors."""
    (x, x_levels), (y, y_levels) = left, right
    reach = math.sqrt(2 - 2 * cosine) + _SLACK
    x_ends, y_ends = x_levels[-1][2], y_levels[-1][2]
    found, size = [], 0
    for i, j in _top_pairs(left, right, reach):
        for level in range(1, len(x_levels)):
            i, j = _expand(i, j, x_levels[level - 1][2], y_levels[level - 1][2])
            near = _near(left, right, i, j, level, reach)
            i, j = i[near], j[near]
        # The vectors of surviving leaves: those of small ones pair by pair, large ones as a whole.
        large = (x_ends[i + 1] - x_ends[i]) * (y_ends[j + 1] - y_ends[j]) > 64
        a, b = _expand(i[~large], j[~large], x_ends, y_ends)
        for at in range(0, len(a), 100_000):
            s = slice(at, at + 100_000)
            linked = np.einsum("nd,nd->n", x[a[s]], y[b[s]]) >= cosine
            found.append((a[s][linked], b[s][linked]))
            size += len(found[-1][0])
        for n, m in zip(i[large], j[large]):
            a, b = np.nonzero(x[x_ends[n] : x_ends[n + 1]] @ y[y_ends[m] : y_ends[m + 1]].T >= cosine)
            found.append((a + x_ends[n], b + y_ends[m]))
            size += len(a)
            if size > 1_000_000:
                yield tuple(map(np.concatenate, zip(*found)))
                found, size = [], 0
    if found:
        yield tuple(map(np.concatenate, zip(*found)))


def join_up(low: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Given the smallest item that each item reaches, the same after pairs (a, b) are linked too."""
    while True:
        x, y = low[a], low[b]
        apart = x != y
        if not apart.any():
            return low
        a, b = a[apart], b[apart]
        to = np.arange(len(low))
        np.minimum.at(to, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (to != to[to]).any():
            to = to[to]
        low = to[low]


_BLOCK = "block string, ids binary, vectors binary, centres array<binary>, covers array<binary>, children array<binary>"


def _block(key: tuple, table: pa.Table) -> pa.Table:
    """One row with the vectors of a block, in the order of their tree, and the tree."""
    ids, v = table.column("vec_id").to_numpy(), table.column("v").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    order, levels = build_tree(v)
    centres, covers, children = ([[x.astype(kind).tobytes() for x in part]] for part, kind in zip(zip(*levels), (np.int64, np.float64, np.int64)))
    many = pa.list_(pa.binary())
    return pa.table({
        "block": ["/".join(str(k.as_py()) for k in key)], "ids": pa.array([ids[order].tobytes()], pa.binary()), "vectors": pa.array([v[order].tobytes()], pa.binary()),
        "centres": pa.array(centres, many), "covers": pa.array(covers, many), "children": pa.array(children, many),
    })


def _tree(row: dict) -> tuple:
    levels = [tuple(np.frombuffer(x, kind) for x, kind in zip(level, (np.int64, np.float64, np.int64))) for level in zip(row["centres"], row["covers"], row["children"])]
    return np.frombuffer(row["vectors"], np.float64).reshape(len(row["ids"]) // 8, -1), levels


def _compare(cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                left = _tree(row["one"])
                same = row["one"]["block"] == row["other"]["block"]
                right = left if same else _tree(row["other"])
                ids = np.frombuffer(row["one"]["ids"], np.int64)
                ids = ids if same else np.concatenate([ids, np.frombuffer(row["other"]["ids"], np.int64)])
                shift = 0 if same else len(left[0])
                order = np.argsort(ids, kind="stable")
                place = np.argsort(order)
                counts, low = np.zeros(len(ids), np.int64), np.arange(len(ids))
                for a, b in linked_pairs(left, right, cosine):
                    b = b + shift
                    a, b = place[a[a != b]], place[b[a != b]]
                    counts += np.bincount(a, minlength=len(ids))
                    if not same:
                        counts += np.bincount(b, minlength=len(ids))
                    low = join_up(low, a, b)
                found = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[order][found]), pa.array(counts[found]), pa.array(ids[order][low[found]])], names=["vec_id", "n", "low"])

    return run


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) with at least the given cosine.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    id reachable by links, itself included) and ``kept`` (whether that is its own). A vector that is
    NULL, zero, or has NULL or non-finite components links with nothing, as do vectors of different
    lengths with each other. Rows that repeat an id count as one vector.
    """
    spark = vectors.sparkSession
    root = work_path(spark, "vectors")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).dropDuplicates(["vec_id"])
    # Scaled by the largest component first, so that no square overflows or vanishes.
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    top = F.array_max(F.transform("v", F.abs))
    good = rows.where("vec_id is not null").where(usable).where(top > 0).select("vec_id", F.transform("v", lambda x: x / top).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    good = keep(good.select("vec_id", F.size("v").alias("d"), F.transform("v", lambda x: x / length).alias("v")), "unit")

    # Anchors by vector length; a length that the sample lacks has one cell.
    count = min(ANCHORS, -(-good.count() // BLOCK))
    sample = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(ANCHOR_SAMPLE).select("d", "v").collect()
    anchors = {d: far_apart(np.array([r["v"] for r in sample if r["d"] == d]), count) for d in {r["d"] for r in sample}}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            cell, apart = np.zeros(len(sizes), np.int32), np.full(len(sizes), 2.0)
            for d in np.unique(sizes):
                if d in anchors:
                    own = np.flatnonzero(sizes == d)
                    x = batch.column(2).take(pa.array(own)).flatten().to_numpy().reshape(len(own), d)
                    distance = np.sqrt(np.maximum(0, 2 - 2 * (x @ anchors[d].T)))
                    cell[own], apart[own] = distance.argmin(1), distance.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(apart)], names=["vec_id", "d", "v", "cell", "apart"])

    placed = keep(good.mapInArrow(assign, "vec_id long, d int, v array<double>, cell int, apart double"), "placed")
    # One row per cell: at most ANCHORS for each vector length.
    cells = placed.groupBy("d", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"), F.max("apart").alias("radius")).orderBy("d", "cell").collect()

    def may_meet(a, b) -> bool:
        if a["d"] not in anchors or a["cell"] == b["cell"]:
            return True
        between = float(np.linalg.norm(anchors[a["d"]][a["cell"]] - anchors[a["d"]][b["cell"]]))
        return between <= a["radius"] + b["radius"] + math.sqrt(2 - 2 * cosine) + _SLACK

    meeting = [(a["d"], a["cell"], b["cell"], a["parts"], b["parts"]) for a in cells for b in cells if a["d"] == b["d"] and a["cell"] <= b["cell"] and may_meet(a, b)]
    pairs = spark.createDataFrame(meeting, "d int, x int, y int, nx int, ny int")
    pairs = pairs.withColumn("px", F.explode(F.sequence(F.lit(1), "nx"))).withColumn("py", F.explode(F.sequence(F.lit(1), "ny"))).where("x < y or px <= py")

    parts = spark.createDataFrame([(c["d"], c["cell"], c["parts"]) for c in cells], "d int, cell int, parts int")
    dealt = placed.join(parts, ["d", "cell"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int") + 1)
    blocks = keep(dealt.select("d", "cell", "part", "vec_id", "v").groupBy("d", "cell", "part").applyInArrow(_block, _BLOCK), "blocks")

    def side(name: str) -> DataFrame:
        return blocks.select(F.col("block").alias(f"{name}_block"), F.struct("*").alias(name))

    named = pairs.select(F.concat_ws("/", "d", "x", "px").alias("one_block"), F.concat_ws("/", "d", "y", "py").alias("other_block"))
    both = named.join(side("one"), "one_block").join(side("other"), "other_block").select("one", "other")
    found = keep(both.mapInArrow(_compare(cosine), "vec_id long, n long, low long"), "found")
    label = connected_components(found, "vec_id", "low").select(F.col("node").alias("vec_id"), "component")
    links = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(links, "vec_id", "left").join(label, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicates of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
