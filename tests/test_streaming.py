"""Streaming jobs: restarts resume without loss or duplication, and late or out-of-order
input still gives the batch result."""

import os

from pyspark.sql import functions as F

from rankmart.plans import refresh
from rankmart.sources.tables import read_associations, read_table
from rankmart.streaming import dictionary, ingest, monitor


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_ingest_restart_has_no_loss_or_duplicates(spark, sf001, tmp_path):
    assoc = read_associations(spark, sf001)
    landing = str(tmp_path / "landing")
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _land(assoc.where("release < '25.06'"), landing, "part_a")
    ingest.ingest_stream(spark, landing, sink, ck, file_glob="*.parquet")
    first = spark.read.parquet(sink).count()
    # A restart after more files landed picks up only the new ones.
    _land(assoc.where("release >= '25.06'"), landing, "part_b")
    ingest.ingest_stream(spark, landing, sink, ck, file_glob="*.parquet")
    # A restart with nothing new changes nothing.
    ingest.ingest_stream(spark, landing, sink, ck, file_glob="*.parquet")
    out = spark.read.parquet(sink)
    assert first == assoc.where("release < '25.06'").count()
    assert out.count() == assoc.count()
    assert out.exceptAll(ingest.stage_stream(assoc)).count() == 0


def test_monitor_restart_does_not_double_count(spark, sf001, tmp_path):
    assoc = read_associations(spark, sf001)
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "counts"), str(tmp_path / "ck")
    _land(assoc.where("release < '25.06'"), landing, "a")
    monitor.monitor_stream(spark, landing, table, ck)
    _land(assoc.where("release >= '25.06'"), landing, "b")
    monitor.monitor_stream(spark, landing, table, ck)
    got = spark.read.parquet(table)
    want = monitor.qualifying_counts(assoc)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_dictionary_stream_with_late_responses_matches_batch(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.1")
    responses = read_table(spark, d, "gene_responses")
    landing, table, ck = str(tmp_path / "landing"), str(tmp_path / "dict"), str(tmp_path / "ck")
    # Newer responses land first; older attempts and runs arrive late.
    newest_first = responses.withColumn("late", F.col("attempt") == 1)
    _land(newest_first.where("not late").drop("late"), landing, "first")
    dictionary.dictionary_stream(spark, landing, table, ck)
    _land(newest_first.where("late").drop("late"), landing, "second")
    dictionary.dictionary_stream(spark, landing, table, ck)
    got = spark.read.parquet(table).select("ensembl_id", "gene_symbol")
    want = refresh.gene_dictionary(spark, d)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_streams_read_tables_of_one_file_and_of_several(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.001")
    for name in ("associations", "gene_responses"):
        read_table(spark, d, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (ingest.stream_ingest_associations, monitor.stream_qualifying_counts, dictionary.stream_decode_gene_responses):
        one, several = job(spark, d), job(spark, str(tmp_path))
        assert one.count() == several.count() > 0
        assert one.exceptAll(several).isEmpty()
