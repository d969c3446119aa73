"""The Merkle manifest against a tree built in plain Python, over more than one superblock."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rankmart.llm import manifest


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(level):
    """The top of a tree, and the digests left and right of each leaf's way up."""
    ways, place = [[] for _ in level], list(range(len(level)))
    while len(level) > 1:
        for way, (i, p) in zip(ways, enumerate(place)):
            first = p // 16 * 16
            way.append(("".join(level[first:p]), "".join(level[p + 1 : first + 16])))
            place[i] = p // 16
        level = [_hash("".join(level[i : i + 16])) for i in range(0, len(level), 16)]
    return level[0], ways


def _audit(rows, altered):
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r[0], _leaf(r))):
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [_tree([_leaf(r) for r in sources[s]]) for s in names]
    root, upper = _tree([top for top, _ in trees])
    out = []
    for name, (top, ways), above in zip(names, trees, upper):
        for row, way in zip(sources[name], ways):
            digest = _leaf((*row[:-1], altered(row)))
            for left, right in way + above:
                digest = _hash(left + digest + right)
            out.append((row[0], _leaf(row), top, root, "".join(a + b for a, b in way + above), digest, digest == root))
    return sorted(out)


SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


@pytest.mark.parametrize("sizes", [{"only": 1}, {None: 1, "": 16, "é": 17, "z": 2}, {"hot": 4097, None: 3}, {"two": 8192, "one": 4096}])
def test_audit_equals_a_plain_tree(spark, sizes):
    rows = [(n % 5000, source, None, n, None if n % 7 == 0 else f"Text é {n}") for source, size in sizes.items() for n in range(size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = F.when(F.col("n_chars") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    want = _audit(rows, lambda r: r[4].lower() if r[4] and r[3] % 3 == 0 else r[4])
    assert sorted(tuple(r) for r in manifest.audit_documents(docs, found).collect()) == want


def test_unaltered_and_repeated_rows_are_verified(spark):
    rows = [(1, "a", "en", 3, "abc")] * 20 + [(2, "b", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("tree", F.lit(1)).withColumn("digest", F.lit("x"))
    got = manifest.audit_documents(docs).collect()
    assert len(got) == 21 and all(r.verified for r in got) and len({r.root for r in got}) == 1
    assert manifest.audit_documents(docs.where("doc_id < 0")).count() == 0
