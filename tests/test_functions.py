"""Column expressions on literal cases, including the edge rules worked out from the spec."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from rankmart.functions import scalar, urls
from rankmart.sources import series


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_width_bucket_follows_documented_edges(spark):
    got = _one(spark, scalar.width_bucket("x", 0.0, 10.0, 5), "x double", [(-5.0,), (10.0,), (12.0,), (0.0,), (1.999,), (None,), (float("nan"),)])
    assert got == [0, 6, 6, 1, 1, None, 6]
    assert _one(spark, scalar.width_bucket("x", 1.0, 11.0, 5), "x double", [(3.0,)]) == [2]
    assert _one(spark, scalar.width_bucket("x", 0.0, 1.0, 10), "x double", [(0.1,), (0.09999,)]) == [2, 1]


def test_round_half_away_uses_the_scaled_double(spark):
    got = _one(spark, scalar.round_half_away("x", 4), "x double", [(0.00015,), (0.72175,), (-0.00025,), (float("nan"),), (None,)])
    assert got[0] == 0.0001
    assert got[1] == round(0.72175 * 10000) / 10000 or got[1] == 0.7218
    assert got[2] == -0.0003 or got[2] == -0.0002
    assert got[3] != got[3]
    assert got[4] is None


def test_safe_arithmetic(spark):
    rows = [(1.0, 2.0, 4), (None, 2.0, 0), (None, None, None), (float("nan"), 1.0, 2)]
    df = spark.createDataFrame(rows, "a double, b double, n long")
    out = df.select(
        scalar.safe_add(["a", "b"]).alias("add"),
        scalar.safe_subtract(["a", "b"]).alias("sub"),
        scalar.safe_divide("a", "n").alias("div"),
    ).collect()
    assert [r.add for r in out[:3]] == [3.0, 2.0, 0.0]
    assert [r.sub for r in out[:3]] == [-1.0, -2.0, 0.0]
    assert [r.div for r in out[:3]] == [0.25, None, None]
    assert out[3].add != out[3].add and out[3].div != out[3].div


def test_surrogate_key_is_md5_of_dash_joined_text(spark):
    rows = [("a", "b", 3), ("a", None, None)]
    got = _one(spark, scalar.surrogate_key(["x", "y", "z"], legacy_null=True), "x string, y string, z long", rows)
    assert got == [hashlib.md5(b"a-b-3").hexdigest(), hashlib.md5(b"a--").hexdigest()]
    marked = _one(spark, scalar.surrogate_key(["x", "y"]), "x string, y string", [("a", None)])
    assert marked == [hashlib.md5(f"a-{scalar.SURROGATE_NULL}".encode()).hexdigest()]


def test_slugify_cases(spark):
    rows = [("?Crohn's D1sease-like",), ("3-Alpha Lyase",), ("",), (None,), (" Ångström – Lee ",)]
    assert _one(spark, scalar.slugify("s"), "s string", rows) == ["crohns_d1sease_like", "_3_alpha_lyase", "", "", "_ngstrm__lee_"]


def test_haversine_known_distance(spark):
    # London to Paris is about 344 km on the 3961-mile sphere.
    km = _one(spark, scalar.haversine_distance("a", "b", "c", "d", unit="km"), "a double, b double, c double, d double", [(51.5074, -0.1278, 48.8566, 2.3522)])[0]
    assert 340 < km < 348


def test_url_parts(spark):
    rows = [("https://a.com:80/x/y#top",), ("https://a.com",), ("http://h.org?uid=7&id=8",), ("android-app://pkg/p?q",), ("a.com?x=1",), (None,)]
    df = spark.createDataFrame(rows, "u string")
    out = df.select(urls.url_host("u").alias("h"), urls.url_path("u").alias("p"), urls.url_parameter("u", "id").alias("i")).collect()
    assert [r.h for r in out] == ["a.com:80", "a.com", "h.org", "pkg", "a.com", None]
    assert [r.p for r in out] == ["x/y#top", "a.com", "", "/pkg/p", "", None]
    assert [r.i for r in out] == [None, None, "7", None, None, None]


def test_intervals_and_date_spine(spark):
    rows = [(dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1, 1)), (dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 1)), (dt.datetime(2024, 1, 1), None)]
    got = _one(spark, scalar.intervals_between("a", "b", "day"), "a timestamp_ntz, b timestamp_ntz", rows)
    assert got == [1, -1, None]
    months = [r[0] for r in series.date_spine(spark, "month", dt.datetime(2024, 1, 31), dt.datetime(2024, 4, 1)).collect()]
    assert months == [dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31)]
    days = series.date_spine(spark, "day", "2018-01-01", "2018-01-10").count()
    assert days == 9


def test_generate_series_bounds(spark):
    assert [r[0] for r in series.generate_series(spark, 3).collect()] == [1, 2, 3]
    for bad in (0, -1):
        try:
            series.generate_series(spark, bad)
        except ValueError:
            continue
        raise AssertionError("a non-positive bound must raise")


def test_strip_unicode(spark):
    got = _one(spark, scalar.strip_unicode("s"), "s string", [(" \t a b \r　",), ("\x1cx\x1f",), (None,)])
    assert got == ["a b", "x", None]
    assert _one(spark, F.length(scalar.strip_unicode("s")), "s string", [("   ",)]) == [0]
