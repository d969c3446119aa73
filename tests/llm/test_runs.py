"""Periodic runs against a search over every period, on random repetitive texts."""

import numpy as np

from rankmart.llm import runs


def _plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            stop = i
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - i >= max(6, 4 * q):
                found.setdefault((i, stop + q - i), q)
            i = stop + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _collapsed(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = np.random.default_rng(4)
    for n in range(400):
        words = []
        while len(words) < n % 90:
            words += rng.integers(0, 1 + n % 6, int(rng.integers(1, 9))).astype(str).tolist() * int(rng.integers(1, 9))
        yield words
    once = [f"w{k}" for k in range(700)]
    yield from (["a"] * 5, ["a"] * 6, ["é"] * 4000, once * 3, once * 4, once[:9] + once * 5 + ["end"], once)


def test_runs_equal_a_search_over_every_period(spark):
    texts = list(_texts())
    rows = [(n, " \n"[n % 2].join(words) + "\t" * (n % 3)) for n, words in enumerate(texts)]
    docs = spark.createDataFrame(rows, "n int, text string").repartition(3)
    for r in docs.select("n", runs.periodic_runs("text").alias("f")).collect():
        want = _plain_runs(texts[r.n])
        assert [tuple(x) for x in r.f.runs] == want
        assert r.f.collapsed == _collapsed(texts[r.n], want)


def test_texts_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), (" \n",)], "text string")
    found = runs.periodic_runs("text").alias("f")
    assert all(r.f.runs == [] and r.f.collapsed == "" for r in docs.select(found).collect())
    assert docs.where("text = 'x'").select(found).count() == 0
