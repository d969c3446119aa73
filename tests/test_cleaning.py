"""Cleaning with a quarantine table, publishing by version, and ranking tenure."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rankmart.plans import cleaning, publish, trends
from rankmart.sources import sinks
from rankmart.sources.sinks import current_version
from rankmart.sources.tables import read_associations


def test_clean_and_quarantined_rows_add_up(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    raw = read_associations(spark, odd)
    rows = cleaning.clean_associations(spark, odd, out)
    assert rows.agg(F.sum("copies")).first()[0] == raw.count()
    clean, rest = spark.table("clean_associations"), spark.table("quarantined_associations")
    assert clean.count() + rest.count() == rows.count() and rest.where("reason is null").isEmpty()
    assert clean.where("reason is not null").isEmpty()
    assert clean.groupBy("disease_id", "target_id", "release").count().where("count > 1").isEmpty()


def test_a_build_that_fails_leaves_the_published_version(spark, tmp_path):
    path = str(tmp_path / "table")
    assert current_version(spark, path) == (0, None)
    sinks.publish(spark.range(3), path)
    before = current_version(spark, path)
    with pytest.raises(Exception, match="made to fail"):
        sinks.publish(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert current_version(spark, path) == before and spark.read.parquet(before[1]).count() == 3
    sinks.publish(spark.range(5), path)
    assert current_version(spark, path)[0] == 2 and spark.read.parquet(current_version(spark, path)[1]).count() == 5


RAW = "diseaseId string, targetId string, associationScore double, evidenceCount long, currentNovelty double, release string"


def test_tenures_break_where_a_release_is_missing(spark, tmp_path):
    calendar = spark.createDataFrame([(r, datetime(2025, n + 1, 1)) for n, r in enumerate(["c", "a", "b", "d", "e"])], "release string, published_at timestamp_ntz")
    seen = [("X", r, s) for r, s in [("c", 0.9), ("a", 0.9), ("d", 0.9), ("e", 0.2)]] + [("Y", r, 0.5) for r in "cade"] + [("Y", "unlisted", 0.5)]
    rows = spark.createDataFrame([("D", t, s, 5, None, r) for t, r, s in seen], RAW)
    path = str(tmp_path / "rankings")
    stored = trends.store_rankings(rows, path)
    want = {("X", "c", "b", 2, 1), ("X", "d", None, 2, 1), ("Y", "c", "b", 2, 2), ("Y", "d", None, 2, 1)}
    assert {tuple(r)[1:] for r in trends.tenures(stored, calendar).collect()} == want
    # Ranking one release again replaces that release only.
    stored = trends.store_rankings(rows.where("release = 'e' and targetId = 'Y'"), path)
    want = {("X", "c", "b", 2, 1), ("X", "d", "e", 1, 1), ("Y", "c", "b", 2, 2), ("Y", "d", None, 2, 1)}
    assert {tuple(r)[1:] for r in trends.tenures(stored, calendar).collect()} == want


def test_a_release_is_published_whole_or_not_at_all(spark, odd, tmp_path, monkeypatch):
    out = str(tmp_path / "release")
    first = sorted(map(str, publish.publish_release(spark, odd, output=out).collect()))
    again = sorted(map(str, publish.publish_release(spark, odd, output=out).collect()))
    assert first == again
    before = current_version(spark, f"{out}/target_rankings")
    failing = spark.createDataFrame([("made_to_fail", 1)], "check_name string, failures long")
    monkeypatch.setattr(publish, "staging_report", lambda rows: failing)
    with pytest.raises(publish.StagingError, match="made_to_fail"):
        publish.publish_release(spark, odd, output=out)
    assert current_version(spark, f"{out}/target_rankings") == before
