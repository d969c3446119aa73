"""Near-duplicate documents: an exact Jaccard join of word shingles with token-combination prefixes.

Two documents link when their sets of distinct shingles have a Jaccard similarity of at least
``percent`` / 100. Comparing all pairs is avoided by signatures that any two linked documents share:

* Shingles are ordered alike in all documents: rare ones first, then frequent ones. Linked sets
  share a large number of shingles, so their first common ones lie in a short prefix of both.
* If the first common shingle is rare, it is a signature by itself.
* Otherwise all common shingles are frequent, and one alone would bring together too many documents.
  The prefix is extended by g places, which makes g + 1 frequent shingles common to both prefixes.
  Dealt to g groups by hash, two of them fall into one group, so the combinations of two shingles
  within a group are the signatures.

Which shingles are frequent is read off a table that counts them over all documents, against a fixed
limit. Any such table gives the same links; a better one only gives fewer candidates.

Documents that share a signature are candidates. Their sizes, and a parity sketch that bounds from
below how many shingles only one of them has, rule most pairs out; the rest is verified on whole
shingle sets. A group of many near copies is not expanded into all its pairs: its members are first
compared with a few pivots of the group, and only pairs that are still in different components are
compared afterwards, once and not for every signature that they share. The components are therefore those of all linked pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.llm.textscan import Slice, distinct, mix, slices, windows
from rankmart.operators.graph import connected_components
from rankmart.session import work_path
from rankmart.sources.tables import read_table

log = logging.getLogger(__name__)

#: A shingle is frequent if more documents than this have it.
FREQUENT = 64
#: The frequency table has a counter for so many bytes of text, up to a size that fits any machine (a bit
#: for each counter). They are counted in blocks.
BYTES_PER_COUNTER, LARGEST_TABLE, BLOCK = 32, 1 << 28, 1 << 15
#: Bits of the parity sketch of a set: how many shingles fall on each bit, modulo 2. Every differing
#: bit of two sketches stands for at least one shingle that only one of the sets has.
SKETCH_BITS = 512
#: Sets of this size and more would fill it, so they have a second one with more bits.
LARGE_SET, LARGE_BITS = 400, 8192
#: Signatures of each node that bring it together with pivots, and pivots per signature and turn.
SAMPLES, PIVOTS = 4, 4
#: Signatures of each node, those that most nodes have, by which pairs are told that meet several times.
LEADING = 8


@dataclass(frozen=True)
class Similarity:
    """Words in a shingle, and the least Jaccard similarity in percent."""

    width: int = 5
    percent: int = 75


def shingle_sets(part: Slice, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: runs of ``width`` words, A-Z lower-cased. A
    text with fewer words is one shingle, one without words has none."""
    start, end, text = part.words()
    hashes = part.span_hash(part.running_hash(fold=True), start, end)
    counts = np.bincount(text, minlength=part.size)
    found, owners = [], []
    for n in range(1, width + 1):
        own = counts[text] == n if n < width else counts[text] >= width
        values, at = windows(hashes[own], text[own], n)
        found.append(values)
        owners.append(text[own][at])
    values, owner = np.concatenate(found), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return [distinct(x) for x in np.split(values[order], np.searchsorted(owner[order], np.arange(1, part.size)))]


def size_bands(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First set size of each band; sizes of linked sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def signatures(values: np.ndarray, frequent: np.ndarray, percent: int, bands: np.ndarray) -> np.ndarray:
    """Signatures of one set; any two linked sets have one in common."""
    n = len(values)
    slack = n - -(-n * percent // 100)
    rare, common = values[~frequent], values[frequent]
    out = [rare[: slack + 1]]
    band = int(np.searchsorted(bands, n, side="right")) - 1
    for label in (band, band + 1):  # sets of two neighbouring bands meet under the upper one's label
        least = int(bands[max(0, label - 1)])
        groups = max(1, least // 16)
        reach = slack + 1 + groups - len(rare)
        if -(-least * percent // 100) <= groups:  # too small to share so many: single shingles
            out.append(mix(common[: max(0, slack + 1 - len(rare))] + np.uint64(label)))
            continue
        prefix = common[: max(0, reach)]
        group = prefix % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        prefix, group = prefix[order], group[order]
        for gap in range(1, len(prefix)):
            same = group[gap:] == group[:-gap]
            if not same.any():
                break
            out.append(mix(mix(prefix[:-gap][same]) + prefix[gap:][same] * np.uint64(3) + np.uint64(label)))
    return distinct(np.concatenate(out))


def parity_sketch(values: np.ndarray, bits: int) -> np.ndarray:
    counts = np.bincount(((mix(values) >> np.uint64(40)) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts % 2 == 1).view(np.int64)


def _count(width: int, counters: int):
    """For each block of counters, which of them the shingles of a partition fall on: two bytes a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = [x % np.uint64(counters) for batch in batches for part in slices(batch.column(0)) for x in [np.concatenate([*shingle_sets(part, width), np.zeros(0, np.uint64)])]]
        at = np.sort(np.concatenate([*sets, np.zeros(0, np.uint64)]).astype(np.uint32))
        block, first = np.unique(at // BLOCK, return_index=True)
        places = np.split((at % BLOCK).astype(np.uint16), first[1:]) if len(block) else []
        yield pa.RecordBatch.from_arrays([pa.array(block.astype(np.int32)), pa.array([p.tobytes() for p in places], pa.binary())], names=["block", "places"])

    return run


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, a bit for every counter: whether more than FREQUENT shingles fell on it."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, places in zip(batch.column(0).to_pylist(), batch.column(1)):
            total.setdefault(block, np.zeros(BLOCK, np.int64))
            total[block] += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=BLOCK)
    bits = [np.packbits(x > FREQUENT).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(bits, pa.binary())], names=["block", "bits"])


def frequent_counters(docs: DataFrame, width: int) -> np.ndarray:
    """A bit for each counter of the frequency table: whether it stands for frequent shingles. The table
    grows with the texts, so that a counter is shared by a few shingles at most, up to LARGEST_TABLE."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(LARGEST_TABLE, max(BLOCK, 1 << (size // BYTES_PER_COUNTER).bit_length()))
    found = docs.select("text").mapInArrow(_count(width, counters), "block int, places binary").repartition("block").mapInArrow(_mark, "block int, bits binary")
    flags = np.zeros((counters // BLOCK, BLOCK // 8), np.uint8)
    for r in found.collect():
        flags[r["block"]] = np.frombuffer(r["bits"], np.uint8)
    return flags.reshape(-1)


def is_frequent(values: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Whether each shingle is frequent by the bits of a table."""
    at = values % np.uint64(8 * len(flags))
    return (flags[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & np.uint8(1) == 1


def _describe(frequent: np.ndarray, rule: Similarity):
    bands = size_bands(rule.percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, rule.width)
                own = [signatures(x, is_frequent(x, frequent), rule.percent, bands) if len(x) else x for x in sets]
                ends = np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32)
                sketches = [parity_sketch(x, SKETCH_BITS) for x in sets]
                large = [parity_sketch(x, LARGE_BITS) if len(x) >= LARGE_SET else x[:0].view(np.int64) for x in sets]
                steps = np.concatenate(([0], np.cumsum([len(x) for x in large]))).astype(np.int32)
                digests = [(int(mix(x).sum(dtype=np.uint64)) ^ len(x), int(np.bitwise_xor.reduce(mix(x * np.uint64(3))))) if len(x) else (0, 0) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.size),
                        pa.array([len(x) for x in sets], pa.int64()),
                        *(pa.array(np.array([d[k] for d in digests], dtype=np.uint64).view(np.int64)) for k in (0, 1)),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(own).view(np.int64))),
                        pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(sketches)), SKETCH_BITS // 64).cast(pa.list_(pa.int64())),
                        pa.ListArray.from_arrays(pa.array(steps), pa.array(np.concatenate(large))),
                    ],
                    names=["doc_id", "n_shingles", "digest_a", "digest_b", "signatures", "sketch", "large"],
                )

    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = shingle_sets(part, width)
                ends = np.concatenate(([0], np.cumsum([len(x) for x in sets]))).astype(np.int32)
                values = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.size), values], names=["node", "shingles"])

    return run


def pairs_across(placed: DataFrame, facts: DataFrame, may_link: Column) -> DataFrame:
    """Pairs (``one``, ``other``) of nodes of different components that have a signature in common.

    ``placed`` has a row per ``signature`` and ``node``, with the node's ``component`` and the ``size`` of the
    signature's group; ``facts`` has what is known of each node as ``set``. Near copies share most of their
    signatures. They are paired only under the first that is leading for both, the largest group first; pairs
    without one may come back once for each signature that they share.
    """
    rank = F.struct((-F.col("size")).alias("order"), F.col("signature").alias("signature"))
    leading = placed.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(rank)), 1, LEADING).alias("leading"))
    before = F.transform(F.filter("leading", lambda s: s < rank), lambda s: s["signature"])
    one = placed.join(leading, "node").join(facts, "node").select("signature", "component", F.col("set").alias("one"), before.alias("before"))
    other = one.select("signature", F.col("one").alias("other"), F.col("component").alias("beyond"), F.col("before").alias("earlier"))
    apart = F.col("component") < F.col("beyond")
    return one.join(other, "signature").where(apart & may_link & ~F.arrays_overlap("before", "earlier")).select("one", "other")


def near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Group documents by links of Jaccard similarity: ``doc_id``, ``n_shingles``, ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, itself included. Documents
    without words, or with a NULL text, link with nothing and have no shingles. Rows that repeat a
    ``doc_id`` count as one document. One row comes back per row of ``docs``.
    """
    spark = docs.sparkSession
    root = work_path(spark, "near-duplicates")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    frequent = frequent_counters(docs, rule.width)
    described = keep(
        docs.mapInArrow(_describe(frequent, rule), "doc_id long, n_shingles long, digest_a long, digest_b long, signatures array<long>, sketch array<long>, large array<long>"), "described"
    )
    # Documents with the same set share a node, the smallest of their ids.
    key = ["n_shingles", "digest_a", "digest_b"]
    nodes = described.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("node"))
    members = described.select("doc_id", *key).join(nodes, key, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    members = keep(members, "members")
    copies = keep(members.where("doc_id != node").select("doc_id").distinct(), "copies")
    single = described.join(copies, "doc_id", "left_anti")
    facts = single.select(F.col("doc_id").alias("node"), F.struct(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch").alias("set"))

    # Nodes that have a signature in common. Of groups of two, one row with both nodes is enough.
    alike = Window.partitionBy("signature")
    held = single.select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("node"))
    held = held.withColumns({"low": F.min("node").over(alike), "high": F.max("node").over(alike), "size": F.count(F.lit(1)).over(alike)})
    held = keep(held.where("low < high and (size > 2 or node = high)").select("signature", "node", "low", "size"), "held")
    groups = held.where("size > 2").select("signature", "node")

    def may_link(x: str, y: str) -> Column:
        """False only for pairs whose sizes or sketches rule a link out."""
        x, y = F.col(x), F.col(y)
        apart = sum(F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i])) for i in range(SKETCH_BITS // 64))
        close = (100 + rule.percent) * apart <= (100 - rule.percent) * (x["n"] + y["n"])
        return (x["node"] != y["node"]) & (100 * F.least(x["n"], y["n"]) >= rule.percent * F.greatest(x["n"], y["n"])) & close

    def with_sets(pairs: DataFrame) -> DataFrame:
        """Pairs of nodes (x, y) as pairs of what is known of them, without those that can't link."""
        pairs = pairs.select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
        both = pairs.join(facts.select(F.col("node").alias("x"), F.col("set").alias("one")), "x").join(facts.select(F.col("node").alias("y"), F.col("set").alias("other")), "y")
        return both.where(may_link("one", "other"))

    def verified(pairs: DataFrame, turn: int) -> DataFrame:
        """Of candidate pairs (one, other), those that link by their whole shingle sets."""
        pairs = keep(pairs.select(F.least("one.node", "other.node").alias("x"), F.greatest("one.node", "other.node").alias("y"), (F.col("one.n") + F.col("other.n")).alias("n")).distinct(), f"pairs{turn}")
        # Large sets are costly to bring together, so their second sketches are compared first.
        more = single.where(F.size("large") > 0).select("doc_id", "large")
        both = pairs.join(more.toDF("x", "lx"), "x", "left").join(more.toDF("y", "ly"), "y", "left")
        sizes = F.coalesce(F.aggregate(F.zip_with("lx", "ly", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, b: n + b), F.lit(0))
        pairs = keep(both.where((100 + rule.percent) * sizes <= (100 - rule.percent) * F.col("n")).select("x", "y"), f"likely{turn}")
        wanted = keep(pairs.select(F.explode(F.array("x", "y")).alias("doc_id")).distinct(), f"wanted{turn}")
        sets = docs.join(wanted, "doc_id", "left_semi").mapInArrow(_shingle_rows(rule.width), "node long, shingles array<long>")
        sets = sets.dropDuplicates(["node"])
        both = pairs.join(sets.select(F.col("node").alias("x"), F.col("shingles").alias("sx")), "x").join(sets.select(F.col("node").alias("y"), F.col("shingles").alias("sy")), "y")
        overlap = F.size(F.array_intersect("sx", "sy"))
        linked = both.where(100 * overlap >= rule.percent * (F.size("sx") + F.size("sy") - overlap))
        return keep(linked.select("x", "y"), f"links{turn}")

    def joined_up(label: DataFrame, new: DataFrame) -> DataFrame:
        """Components with new links: each old one is a star around its label."""
        return connected_components(label.toDF("x", "y").unionByName(new), "x", "y")

    label = held.select("node", F.col("low").alias("component")).where(F.lit(False))  # no links are known yet

    def with_component(nodes: DataFrame) -> DataFrame:
        return nodes.join(label, "node", "left").withColumn("component", F.coalesce("component", "node"))

    # Near copies have most signatures in common, so a few of each node bring together most of a group.
    picked = [F.min_by("signature", F.xxhash64("signature", F.lit(k))) for k in range(SAMPLES)]
    few = keep(groups.groupBy("node").agg(F.array_distinct(F.array(*picked)).alias("s")).select("node", F.explode("s").alias("signature")), "few")
    turn, gained, total = 0, 0, 0
    while turn == 0 or gained > total / 20:
        turn += 1
        chosen = [F.min_by(F.struct("node", "component"), F.xxhash64("node", F.lit(turn * PIVOTS + k))) for k in range(PIVOTS)]
        placed = with_component(few)
        pivots = placed.groupBy("signature").agg(F.array_distinct(F.array(*chosen)).alias("pivots"))
        pairs = placed.join(pivots, "signature").select("node", "component", F.explode("pivots").alias("p")).where("component != p.component")
        pairs = pairs.select(F.col("node").alias("x"), F.col("p.node").alias("y"))
        if turn == 1:  # groups of two are compared along with the first pivots
            pairs = pairs.unionByName(held.where("size = 2").select(F.col("low").alias("x"), F.col("node").alias("y")))
        new = verified(with_sets(pairs), turn)
        gained = new.count()
        log.info("near duplicates, turn %d: %d links more", turn, gained)
        if gained:
            label = keep(joined_up(label, new), f"label{turn}")
        total += gained

    # All pairs that share a signature and are still in different components.
    placed = with_component(groups)
    mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size")).where("low < high")
    placed = keep(placed.join(mixed.select("signature", "size"), "signature"), "placed")
    rest = verified(pairs_across(placed, facts, may_link("one", "other")), turn + 1)
    if not rest.isEmpty():
        label = joined_up(label, rest)
    return members.join(label, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, and all documents without
    an id, which no group can name."""
    named = docs.where("doc_id IS NOT NULL")
    first = near_duplicates(named).where("doc_id = component_id").select("doc_id")
    return named.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
