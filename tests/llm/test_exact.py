"""Exact duplicates against plain grouping, with frequent and rare texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankmart.llm import exact

TEXTS = ["same"] * 60 + ["Same", None, "", " ", "twice", "twice", "é" * 5000] + [f"text {n}" for n in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, t, 1, 2) for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest int, size int").repartition(5)


@pytest.mark.parametrize("support", [0.001, 0.1, 0.9])
def test_groups_equal_plain_grouping(docs, support):
    groups = defaultdict(list)
    for n, t in enumerate(TEXTS):
        groups[hashlib.sha256((t or "").encode()).hexdigest()].append(n)
    want = {(n, max(g), len(g), n == max(g), digest) for digest, g in groups.items() for n in g}
    assert {tuple(r) for r in exact.exact_duplicates(docs, support=support).collect()} == want


def test_frequent_digests_hold_every_large_group(docs):
    rows = docs.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"), F.col("doc_id").alias("id"), F.monotonically_increasing_id().alias("row"))
    found = exact.frequent_digests(rows, 0.25).collect()
    assert len(found) <= 4 and (60, 59) in {(r.size, r.winner) for r in found}


def test_odd_rows(spark, docs):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b"), (4, "A")], "doc_id int, text string")
    got = exact.exact_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 3, 3, False), (3, 3, 3, False), (3, 3, 3, True), (4, 4, 1, True),
    ]
    assert exact.exact_duplicates(rows, text=F.lower("text")).where("kept").count() == 2
    assert exact.exact_duplicates(docs.where("doc_id < 0")).count() == 0
