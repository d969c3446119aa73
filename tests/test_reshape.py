"""Reshaping and unions on small tables built here."""

import pytest
from pyspark.sql import functions as F

from rankmart.operators import reshape, unions


def test_star_and_nullcheck(spark):
    df = spark.createDataFrame([("a", "", 1)], "field_1 string, field_2 string, field_3 int")
    assert reshape.star(df, ["FIELD_2"], prefix="p_").columns == ["p_field_1", "p_field_3"]
    assert reshape.star(df, ["field_1", "field_2", "field_3"]).columns == []
    row = reshape.nullcheck_table(df.union(spark.createDataFrame([(" ", None, 2)], df.schema))).collect()
    assert [tuple(r) for r in row] == [("a", None, 1), (" ", None, 2)]


def test_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([(1, "n", 2.5, None, True)], "customer_id int, name string, a double, b double, flag boolean")
    out = reshape.unpivot(df, exclude=["CUSTOMER_ID"], remove=["name"], field_name="prop", value_name="val")
    assert out.columns == ["customer_id", "prop", "val"]
    assert sorted((r.prop, r.val) for r in out.collect() if r.val is not None) == [("a", "2.5"), ("flag", "true")]
    assert out.count() == 3


def test_pivot_fills_zero(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("S", "red"), ("M", "red"), ("L", None)], "size string, color string")
    out = {r["size"]: (r["red"], r["blue"], r["blue's"]) for r in reshape.pivot(df, ["size"], "color", ["red", "blue", "blue's"]).collect()}
    assert out == {"S": (2, 1, 0), "M": (1, 0, 0), "L": (0, 0, 0)}
    slug = reshape.pivot(df, ["size"], "color", ["red"], prefix="Col ", quote_identifiers=False)
    assert slug.columns == ["size", "col_red"]
    counted = {r["size"]: r["red"] for r in reshape.pivot(df, ["size"], "color", ["red"], agg="count").collect()}
    assert counted == {"S": 3, "M": 1, "L": 1}


def test_deduplicate_keeps_winner_with_nulls(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, None), (2, 2, "c"), (2, 2, "c")], "user_id int, version int, note string")
    got = sorted((r.user_id, r.version, r.note) for r in reshape.deduplicate(df, ["user_id"], [F.col("version").desc()]).collect())
    assert got == [(1, 3, None), (2, 2, "c")]


def test_column_values_order_and_limit(spark):
    rows = [(v,) for v in "abcdef"] + [("g",)] * 5 + [(None,), (None,)]
    df = spark.createDataFrame(rows, "field string")
    got = [(r.value, r.n_rows, r.position) for r in reshape.column_values(df, "field").orderBy("position").collect()]
    assert got[0] == ("g", 5, 1) and got[1] == (None, 2, 2) and got[2] == ("a", 1, 3) and len(got) == 8
    assert reshape.column_values(df, "field", max_records=2).count() == 2
    assert reshape.column_values(df.where("false"), "field").count() == 0


def test_column_values_by_any_aggregate_and_default(spark):
    df = spark.createDataFrame([("a", 3), ("a", 9), ("b", 9), ("c", None), ("d", 1)], "field string, seen int")

    def values(rows, **options):
        return [(r.value, r.n_rows) for r in reshape.column_values(rows, "field", **options).orderBy("position").collect()]

    assert values(df, order_by=F.max("seen")) == [("a", 2), ("b", 1), ("d", 1), ("c", 1)]
    assert values(df, order_by=F.min("seen"), ascending=True, max_records=2) == [("d", 1), ("a", 2)]
    assert values(df, where="seen > 99", default=["y", "x"]) == [("y", 0), ("x", 0)]
    assert values(df, where="seen > 8", default=["y"]) == [("a", 1), ("b", 1)]


def test_attach_scalar(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    q = spark.createDataFrame([("v1", 2), ("v0", 1)], "s string, o int").orderBy("o")
    assert [r.s for r in reshape.attach_scalar(df, q, "s", default="none").collect()] == ["v0", "v0"]
    empty = q.where("false")
    assert [r.s for r in reshape.attach_scalar(df, empty, "s", default="none").collect()] == ["none", "none"]
    null = spark.createDataFrame([(None,)], "s string")
    assert [r.s for r in reshape.attach_scalar(df, null, "s", default="none").collect()] == [None, None]


def test_group_by_ordinal(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 3.0), ("b", 2, None)], "g string, h int, v double")
    got = sorted(tuple(r) for r in reshape.group_by_ordinal(df, 2, F.avg("v").alias("m")).collect())
    assert got == [("a", 1, 2.0), ("b", 2, None)]


def test_union_relations_superset_and_options(spark):
    genes = spark.createDataFrame([(1, "BRX7")], "key int, symbol string")
    traits = spark.createDataFrame([(2, "tall", 7)], "KEY int, trait string, weight int")
    out = unions.union_relations({"genes": genes, "traits": traits})
    assert out.columns == ["_dbt_source_relation", "key", "symbol", "trait", "weight"]
    assert sorted(tuple(r) for r in out.collect()) == [("genes", 1, "BRX7", None, None), ("traits", 2, None, "tall", 7)]
    only = unions.union_relations({"genes": genes, "traits": traits}, include=["KEY"], source_column_name=None)
    assert only.columns == ["key"]
    typed = unions.union_relations({"genes": genes, "traits": traits}, column_override={"key": "string"}, where=F.col("key") > 1)
    assert [r.key for r in typed.collect()] == ["2"]
    with pytest.raises(ValueError):
        unions.union_relations({"genes": genes}, include=["key"], exclude=["symbol"])
    with pytest.raises(ValueError):
        unions.union_relations({"genes": genes}, exclude=["key", "symbol"])


def test_union_by_pattern_uses_like(spark):
    for name, rows in [("lab_run_a1", [(1, "x")]), ("lab_run_a2", [(2, "y")]), ("lab_runb", [(3, "z")])]:
        spark.createDataFrame(rows, "plate int, outcome string").createOrReplaceTempView(name)
    assert unions.relations_by_pattern(spark, "lab_run_%") == ["lab_run_a1", "lab_run_a2", "lab_runb"]
    assert unions.relations_by_pattern(spark, "LAB_RUN_A%", exclude="%a2") == ["lab_run_a1"]
    out = unions.union_by_prefix(spark, "lab_run_a")
    assert sorted(r._dbt_source_relation for r in out.collect()) == ["lab_run_a1", "lab_run_a2"]
