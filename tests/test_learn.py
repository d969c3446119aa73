"""Learned models on a score matrix with planted structure built here: held-out accuracy must
beat the mean, and clusters must recover the planted groups."""

import numpy as np
from pyspark.sql import functions as F

from rankmart.operators import learn


def _planted(spark, seed=1):
    rng = np.random.default_rng(seed)
    n_d, n_t = 40, 60
    group = np.arange(n_d) % 2
    # Two groups of diseases with opposite preferences over two blocks of targets.
    base = np.where(group[:, None] == (np.arange(n_t)[None, :] % 2), 0.8, 0.2)
    scores = np.clip(base + rng.normal(0, 0.03, size=(n_d, n_t)), 0.0, 1.0)
    rows = [(f"D{i:02d}", f"T{j:02d}", float(scores[i, j])) for i in range(n_d) for j in range(n_t)]
    df = spark.createDataFrame(rows, "disease_id string, target_id string, score double")
    held = df.where(F.xxhash64("disease_id", "target_id") % 5 == 0)
    return df.subtract(held), held, group


def test_held_out_predictions_beat_the_mean(spark):
    train, held, _ = _planted(spark)
    pred = learn.predict_unobserved(train, rank=4, reg=0.01, max_iter=15)
    joined = pred.join(held, ["disease_id", "target_id"]).toPandas()
    mean = train.agg(F.avg("score")).first()[0]
    rmse = float(np.sqrt(((joined.predicted_score - joined.score) ** 2).mean()))
    base = float(np.sqrt(((mean - joined.score) ** 2).mean()))
    assert len(joined) == held.count()
    assert rmse < 0.5 * base


def test_clusters_recover_planted_groups(spark):
    train, _, group = _planted(spark)
    model, diseases, _ = learn.fit_factors(train, rank=4, reg=0.01, max_iter=15)
    got = {r.disease_id: r.cluster for r in learn.cluster_profiles(model, diseases, k=2).collect()}
    assert len(got) == 40
    labels = [got[f"D{i:02d}"] for i in range(40)]
    agree = sum(int(a == b) for a, b in zip(labels, group))
    assert agree in (0, 40)


def test_panel_predictions_cover_exactly_the_missing_pairs(spark, sf001):
    from rankmart.plans import analytics
    from rankmart.sources.tables import read_table

    rows = read_table(spark, sf001, "panel_scores").collect()
    seen = {(r.diseaseId, r.targetId) for r in rows if r.associationScore is not None and 0 <= r.associationScore <= 1}
    every = {(d, t) for d in {d for d, _ in seen} for t in {t for _, t in seen}}
    got = analytics.predict_missing_associations(spark, sf001).collect()
    assert len(got) == len(every - seen) and {(r.disease_id, r.target_id) for r in got} == every - seen
    assert all(0 <= r.predicted_score <= 1 for r in got)


def test_withheld_panel_scores_are_predicted(spark, data_root):
    from rankmart.plans import analytics
    from rankmart.sources.tables import read_table

    for folder in ("sf0.001", "sf0.01"):
        scores = analytics.panel_scores(read_table(spark, f"{data_root}/{folder}", "panel_scores"))
        withheld = F.pmod(F.xxhash64("disease_id", "target_id"), F.lit(10)) == 0
        train = scores.where(~withheld)
        both = learn.predict_unobserved(train).join(scores.where(withheld), ["disease_id", "target_id"]).toPandas()
        mean = train.agg(F.avg("score")).first()[0]
        assert len(both) > 200
        assert ((both.predicted_score - both.score) ** 2).mean() ** 0.5 < 0.35 * ((mean - both.score) ** 2).mean() ** 0.5
