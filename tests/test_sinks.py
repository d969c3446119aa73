"""Publishing by name as a view or as a rebuilt table."""

from rankmart.sources.sinks import materialize


def test_view_and_table(spark, tmp_path):
    df = spark.createDataFrame([(2, "b"), (1, "a"), (3, "c")], "k int, v string")
    view = materialize(df, "published_view")
    assert sorted(r.k for r in spark.table("published_view").collect()) == [1, 2, 3]
    assert view.count() == 3
    path = str(tmp_path / "t")
    materialize(df, "published_table", path, cluster_by=["k"])
    # Rebuilding replaces the table in full.
    table = materialize(df.where("k > 1"), "published_table", path, cluster_by=["k"])
    assert sorted(r.k for r in table.collect()) == [2, 3]
