"""Sketch-based statistics stay within their stated error of the exact answers, and the
per-disease histogram agrees with the row-level bucket."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rankmart.operators.stats import distribution_shift, hypergeometric_tail
from rankmart.plans import analytics


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_distinct_within_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    t = pq.read_table(os.path.join(d, "associations.parquet"), columns=["diseaseId", "targetId", "release"]).to_pandas()
    cur = t[t.release == "26.03"]
    exact = cur.dropna(subset=["targetId"]).groupby("diseaseId").targetId.nunique()
    got = {r.disease_id: r.approx_targets for r in analytics.approx_distinct_targets_per_disease(spark, d).collect()}
    assert set(got) == set(cur.diseaseId.unique())
    for disease, n in got.items():
        e = int(exact.get(disease, 0))
        assert abs(n - e) <= 0.05 * e + 2


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_approx_quantiles_within_rank_bound(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    t = pq.read_table(os.path.join(d, "associations.parquet"), columns=["diseaseId", "associationScore", "release"]).to_pandas()
    cur = t[(t.release == "26.03") & t.associationScore.notna()]
    cur = cur[~np.isnan(cur.associationScore)]
    groups = {k: np.sort(v.to_numpy()) for k, v in cur.groupby("diseaseId").associationScore}
    rows = analytics.approx_score_quantiles(spark, d).collect()
    assert {r.disease_id for r in rows} == set(groups)
    for r in rows:
        s = groups[r.disease_id]
        assert r.n_scores == len(s)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in s
            at_most = int(np.searchsorted(s, v, side="right"))
            assert abs(at_most - q * len(s)) <= 0.01 * len(s) + 1


def test_hypergeometric_tail_equals_exact_fractions(spark):
    cases = [(k, n, m, t) for t in (1, 7, 30, 5000) for m in (1, 3, 7, 25) for n in (1, 2, 6, 28) for k in (1, 2, 5) if max(1, n + m - t) <= k <= min(n, m) and max(n, m) <= t]
    rows = spark.createDataFrame(cases, "k long, n long, m long, t long")
    got = rows.select("*", hypergeometric_tail(*(F.col(c) for c in "knmt")).alias("p")).collect()
    assert len(got) == len(cases) > 30
    for k, n, m, t, p in got:
        want = sum(math.comb(m, i) * math.comb(t - m, n - i) for i in range(k, min(n, m) + 1)) / math.comb(t, n)
        assert p == pytest.approx(want, rel=1e-11)


def test_distribution_shift_of_equal_and_separate_values(spark):
    rows = [("same", 0.1, 1, 2), ("same", 0.5, 2, 4), ("apart", 0.1, 3, 0), ("apart", 0.2, 0, 5), ("half", 1.0, 1, 0), ("half", 2.0, 1, 2), ("new", 1.0, 4, 0)]
    counts = spark.createDataFrame(rows, "g string, v double, now long, before long")
    got = {r.g: (r.n_now, r.n_before, r.shift) for r in distribution_shift(counts, ["g"], "v", "now", "before").collect()}
    assert got == {"same": (3, 6, 0.0), "apart": (3, 5, 1.0), "half": (2, 2, 0.5)}
