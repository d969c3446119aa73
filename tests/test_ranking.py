"""Ranking chain: filter thresholds, ties, top-k with ties, label fallback, skew-safe ranks and
the planned shape of the mart."""

import contextlib
import io
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rankmart.operators import lookups, ranking
from rankmart.operators.ordering import rank_desc, with_row_index
from rankmart.plans import mart

STAGED = "disease_id string, target_id string, association_score double, evidence_count long, current_novelty double"


def test_evidence_filter_is_strict_and_drops_nulls(spark):
    rows = [("D", "T1", 0.1, 9, None), ("D", "T2", 0.9, 2, None), ("D", "T3", None, 9, None), ("D", "T4", 0.11, 3, None), ("D", "T5", float("nan"), 3, None), ("D", "T6", 0.5, None, None)]
    kept = ranking.filter_evidence(spark.createDataFrame(rows, STAGED))
    assert sorted(r.target_id for r in kept.collect()) == ["T4", "T5"]


def test_ties_share_rank_and_leave_gaps(spark):
    rows = [("D", "A", 0.9, 5, None), ("D", "B", 0.9, 5, None), ("D", "C", 0.8, 5, None), ("D", "N", float("nan"), 5, None)]
    df = spark.createDataFrame(rows, STAGED)
    for ranked in (ranking.rank_targets(df), ranking.top_k_per_disease(df, 20)):
        got = {r.target_id: r.rank_within_disease for r in ranked.collect()}
        assert got == {"N": 1, "A": 2, "B": 2, "C": 4}


def test_top_k_keeps_every_tie_at_the_cut(spark):
    rows = [("D", f"T{i:02d}", 1.0 - i / 100, 5, None) for i in range(19)]
    rows += [("D", "X1", 0.5, 5, None), ("D", "X2", 0.5, 5, None), ("D", "X3", 0.5, 5, None), ("D", "Z", 0.1, 5, None)]
    rows += [("D", "X1", 0.5, 5, None)]  # an exact repeat stays a separate row
    top = ranking.top_k_per_disease(spark.createDataFrame(rows, STAGED), 20)
    assert top.count() == 23
    assert top.where("target_id = 'Z'").count() == 0


def test_labels_fall_back_to_the_id(spark):
    df = spark.createDataFrame([("D1", "T1"), ("D2", "T2"), ("D3", "T3"), ("D4", "T4")], "disease_id string, target_id string")
    names = spark.createDataFrame([("D2", None), ("D3", ""), ("D4", " padded ")], "disease_id string, disease_name string")
    got = {r.disease_id: r.disease_name for r in ranking.label(df, names, "disease_id", "disease_id", "disease_name", "disease_name").collect()}
    assert got == {"D1": "D1", "D2": "D2", "D3": "D3", "D4": " padded "}


def test_skew_safe_rank_equals_window_rank(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        disease = "HOT" if i % 3 else f"D{rnd.randrange(40)}"  # one disease holds two thirds of the rows
        score = rnd.choice([0.5, 0.75, None, float("nan")]) if i % 17 == 0 else round(rnd.random(), 2)
        rows.append((disease, f"T{i}", score))
    df = spark.createDataFrame(rows, "g string, t string, s double").repartition(7)
    ours = rank_desc(df, "g", "s", "r")
    want = df.withColumn("w", F.when(F.col("s").isNotNull(), F.rank().over(Window.partitionBy("g").orderBy(F.col("s").desc()))))
    got = {r.t: r.r for r in ours.collect()}
    exp = {r.t: r.w for r in want.collect()}
    assert got == exp


def test_row_index_is_a_dense_total_order(spark):
    df = spark.createDataFrame([(f"k{i:04d}", "a" if i % 5 else "b") for i in range(500)], "k string, g string").repartition(5)
    idx = with_row_index(df, [F.col("k")], "i", group_cols=["g"]).collect()
    for g in ("a", "b"):
        keys = sorted(r.k for r in idx if r.g == g)
        assert [r.i for r in sorted((r for r in idx if r.g == g), key=lambda r: r.k)] == list(range(len(keys)))


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_mart_plan_limits_per_disease_before_the_shuffle(spark, sf001):
    plan = plan_text(mart.mart_plan(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "EqualTo(release,26.03)" in plan and "GreaterThan(associationScore,0.1)" in plan
    assert "timeseries" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_lookup_filter_reaches_the_scan(spark, sf001):
    q = lookups.top_targets(mart.mart_plan(spark, sf001), "EFO_9000000", 10)
    assert "EqualTo(diseaseId,EFO_9000000)" in plan_text(q)


@pytest.fixture
def tiny_mart(spark):
    # Diseases, targets and figures are made up for the test.
    rows = [
        ("D_marsh", "marsh fever", "T_31", "KEL3", 0.64, 12, 0.1, 1),
        ("D_marsh", "marsh fever", "T_08", "OBO1", 0.5, 9, None, 2),
        ("D_marsh", "marsh fever", "T_77", "T_77", 0.20004, 4, 0.9, 3),
        ("D_glass", "D_glass", "T_08", "OBO1", 0.98765, 30, 0.2, 1),
        ("D_glass", "D_glass", "T_12", "ZIM", 0.11, 3, 0.6, 2),
    ]
    schema = ", ".join(f"{c} {t}" for c, t in zip(ranking.MART_COLUMNS, ["string", "string", "string", "string", "double", "long", "double", "long"]))
    return spark.createDataFrame(rows, schema)


def test_lookups_on_a_small_mart(spark, tiny_mart):
    assert [r.gene_symbol for r in lookups.top_targets(tiny_mart, "D_marsh", 2).collect()] == ["KEL3", "OBO1"]
    assert lookups.top_targets(tiny_mart, "D_marsh", 50).count() == 3
    assert lookups.top_targets(tiny_mart, "D_absent", 5).count() == 0
    assert [tuple(r) for r in lookups.list_diseases(tiny_mart).collect()] == [("D_marsh", 3), ("D_glass", 2)]
    assert [r.disease_id for r in lookups.list_diseases(tiny_mart, 1).collect()] == ["D_marsh"]
    labels = {r.disease_id: r.label for r in lookups.disease_catalog(tiny_mart).collect()}
    assert labels["D_marsh"] == "marsh fever (D_marsh)"
    assert [r.score for r in lookups.target_scores(tiny_mart, "D_glass", 5).collect()] == [0.9877, 0.11]
