"""Each data test on a passing and a failing input built here, plus the edge rules of the
count comparisons, equality and ordered checks."""

import datetime as dt

from pyspark.sql import functions as F

from rankmart.operators import checks


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_not_null_and_unique(spark):
    ok = _df(spark, [(1, "a"), (2, "b")], "k int, v string")
    bad = _df(spark, [(1, None), (1, None), (None, "x"), (None, "y")], "k int, v string")
    assert checks.check_not_null(ok, "v").count() == 0
    assert checks.check_not_null(bad, "v").count() == 2
    assert checks.check_unique_combination(ok, ["k"]).count() == 0
    got = sorted(((r.k, r.n_rows) for r in checks.check_unique_combination(bad, ["k"]).collect()), key=repr)
    assert got == [(1, 2), (None, 2)]


def test_accepted_range_and_expression(spark):
    df = _df(spark, [(0.0,), (1.0,), (-0.1,), (1.5,), (None,), (float("nan"),)], "x double")
    assert checks.check_accepted_range(df, "x", 0, 1).count() == 3
    assert checks.check_accepted_range(df, "x", 0, 1, inclusive=False).count() == 5
    assert checks.check_accepted_range(df, "x").count() == 0
    pairs = _df(spark, [(0.3, 0.7), (0.5, 0.5), (0.2, 0.2), (None, 1.0)], "a double, b double")
    assert checks.check_expression_is_true(pairs, "a + b = 1").count() == 1


def test_accepted_values_and_empty_strings(spark):
    df = _df(spark, [(200,), (500,), (500,), (429,)], "s int")
    assert [r.value_field for r in checks.check_not_accepted_values(df, "s", [500, 503]).collect()] == [500]
    assert checks.check_not_accepted_values(df, "s", [503]).count() == 0
    texts = _df(spark, [("a",), ("  ",), ("",), (None,), ("\t",)], "t string")
    assert checks.check_not_empty_string(texts, "t").count() == 2
    assert checks.check_not_empty_string(texts, "t", trim_whitespace=False).count() == 1


def test_group_checks(spark):
    df = _df(spark, [("g1", None, 1.0), ("g1", None, 1.0), ("g2", 1.0, 2.0), ("g2", None, 3.0), ("g3", float("nan"), None)], "g string, v double, w double")
    assert [r.g for r in checks.check_at_least_one(df, "v", ["g"]).collect()] == ["g1"]
    assert sorted(r.g for r in checks.check_not_constant(df, "w", ["g"]).collect()) == ["g1"]
    props = {r.g: r.not_null_proportion for r in checks.check_not_null_proportion(df, "v", 0.6, 1.0, ["g"]).collect()}
    assert props == {"g1": 0.0, "g2": 0.5}
    empty = df.where("false")
    assert checks.check_at_least_one(empty, "v").count() == 1


def test_recency(spark):
    as_of = "2026-06-30 00:00:00"
    df = _df(
        spark,
        [("old", dt.datetime(2025, 1, 1)), ("new", dt.datetime(2026, 6, 29, 1)), ("none", None)],
        "g string, t timestamp_ntz",
    )
    got = [r.g for r in checks.check_recency(df, "t", "day", 400, as_of, group_by=["g"]).collect()]
    assert got == ["old"]
    assert checks.check_recency(df.where("g = 'new'"), "t", "hour", 23, as_of).count() == 0
    assert checks.check_recency(df.where("g = 'new'"), "t", "hour", 22, as_of).count() == 1


def test_relationships_where(spark):
    child = _df(spark, [("a", 1), ("a", 1), ("b", 1), (None, 1), ("c", 0)], "id string, keep int")
    parent = _df(spark, [("a", "x"), ("b", ""), ("c", "y")], "id string, name string")
    got = checks.check_relationships_where(child, "id", parent, "id", F.col("keep") == 1, F.col("name") != "")
    assert sorted(r.id for r in got.collect()) == ["b"]
    assert got.columns == ["id", "right_id"]


def test_count_comparisons(spark):
    a = _df(spark, [(1,), (1,), (2,), (3,), (None,)], "k int")
    b = _df(spark, [(1,), (2,), (2,), (4,), (None,)], "k int")
    rows = {(r.k_a, r.k_b): r for r in checks.check_equal_rowcount(a, b, ["k"]).collect()}
    assert rows[(1, 1)].diff_count == 1 and rows[(2, 2)].diff_count == 1
    assert rows[(3, None)].diff_count is None and rows[(None, 4)].diff_count is None
    fewer = {(r.k_a, r.k_b): r.row_count_delta for r in checks.check_fewer_rows_than(a, b, ["k"]).collect()}
    assert fewer[(1, 1)] == 1 and fewer[(2, 2)] == 0 and fewer[(3, None)] is None
    same = {(r.k_a, r.k_b): r.row_count_delta for r in checks.check_fewer_rows_than(b.where("k = 4"), b.where("k = 4"), ["k"]).collect()}
    assert same == {(4, 4): 1}
    whole = checks.check_equal_rowcount(a, b).collect()
    assert [(r.count_a, r.count_b, r.diff_count) for r in whole] == [(5, 5, 0)]


def test_equality_ignores_duplicates(spark):
    one_one = _df(spark, [(1,), (1,)], "x int")
    one = _df(spark, [(1,)], "x int")
    one_two = _df(spark, [(1,), (2,)], "x int")
    assert checks.check_equality(one_one, one).count() == 0
    diff = checks.check_equality(one_two, one).collect()
    assert [(r.which_diff, r.x) for r in diff] == [("a_minus_b", 2)]
    assert checks.equality_failures(1, 0) == 2
    nulls = _df(spark, [(None,)], "x int")
    assert checks.check_equality(nulls, nulls).count() == 0
    floats_a = _df(spark, [(1, 0.123456), (2, 1.0)], "id int, f double")
    floats_b = _df(spark, [(1, 0.123457), (2, 1.0)], "id int, f double")
    assert checks.check_equality(floats_a, floats_b).count() == 2
    assert checks.check_equality(floats_a, floats_b, precision=4).count() == 0
    try:
        checks.check_equality(floats_a, floats_b, compare_columns=["id"], exclude_columns=["f"])
    except ValueError:
        pass
    else:
        raise AssertionError("both column lists must raise")


def test_cardinality_equality(spark):
    a = _df(spark, [("x",), ("x",), ("y",), (None,)], "v string")
    b = _df(spark, [("x",), ("y",), ("y",), (None,)], "v string")
    got = sorted((r.value, r.num_rows) for r in checks.check_cardinality_equality(a, "v", b, "v").collect())
    assert got == [("x", 1), ("x", 2), ("y", 1), ("y", 2)]


def test_sequential_values(spark):
    df = _df(spark, [("a", 1), ("a", 2), ("a", 2), ("a", 4), ("b", 7), (None, 8)], "g string, y int")
    got = sorted((r.g, r.y, r.previous_y) for r in checks.check_sequential_values(df, "y", group_by=["g"]).collect())
    assert got == [("a", 2, 2), ("a", 4, 2)]
    ungrouped = sorted((r.y, r.previous_y) for r in checks.check_sequential_values(df, "y").collect())
    assert ungrouped == [(2, 2), (4, 2), (7, 4)]
    days = _df(spark, [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 2),), (dt.datetime(2024, 1, 4),)], "t timestamp_ntz")
    assert checks.check_sequential_values(days, "t", 1, "day").count() == 1


def test_mutually_exclusive_ranges_modes(spark):
    rows = [(0, 1), (1, 5), (5, 5), (6, 9), (8, None)]
    df = _df(spark, rows, "lo int, hi int")

    def bad(**kw):
        return sorted(((r.lower_bound, r.upper_bound) for r in checks.check_mutually_exclusive_ranges(df, "lo", "hi", **kw).collect()), key=lambda t: (t[0], t[1] is None, t[1] or 0))

    assert bad(gaps="allowed") == [(5, 5), (6, 9), (8, None)]
    assert bad(gaps="allowed", zero_length_range_allowed=True) == [(6, 9), (8, None)]
    assert bad(gaps="not_allowed") == [(5, 5), (6, 9), (8, None)]
    assert bad(gaps="required") == [(0, 1), (1, 5), (5, 5), (6, 9), (8, None)]
    part = _df(spark, [("a", 0, 2), ("a", 1, 3), ("b", 0, 2), ("b", 2, 3)], "p string, lo int, hi int")
    got = checks.check_mutually_exclusive_ranges(part, "lo", "hi", partition_by=["p"]).collect()
    assert [(r.p, r.lower_bound) for r in got] == [("a", 0)]


def test_report_statuses(spark):
    empty = _df(spark, [], "x int")
    two = _df(spark, [(1,), (2,)], "x int")
    report = {r.check_name: (r.failures, r.status) for r in checks.check_report({"a": empty, "b": two}).collect()}
    assert report == {"a": (0, "pass"), "b": (2, "error")}
    warned = {r.check_name: r.status for r in checks.check_report({"b": two}, error_if=">5", warn_if=">1").collect()}
    assert warned == {"b": "warn"}


def test_report_counts_by_column_and_scope(spark):
    a, b = _df(spark, [(1,), (1,), (2,)], "g int"), _df(spark, [(1,), (1,), (2,), (2,)], "g int")

    def test(left, where=None):
        return checks.DataTest(left, lambda rows: checks.check_equal_rowcount(rows, b, ["g"]), where, "sum(diff_count)")

    report = checks.check_report({"same": test(b), "less": test(a), "scoped": test(a, "g = 1"), "none": test(a, "g > 5")})
    assert {r.check_name: (r.failures, r.status) for r in report.collect()} == {
        "same": (0, "pass"), "less": (1, "error"), "scoped": (0, "pass"), "none": (0, "pass")
    }


def test_fused_report_counts_equal_each_check(spark, odd, sf001):
    from rankmart.plans import quality

    for d in (odd, sf001):
        fused = {r.check_name: r.failures for r in quality.check_report(spark, d).collect()}
        generic = {r.check_name: r.failures for r in checks.check_report(quality.association_checks(spark, d)).collect()}
        assert fused == generic
