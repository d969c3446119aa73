"""Cleaning of raw association rows: repeats are merged, and rows unfit for ranking get a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmart.operators.ranking import stage_associations


def clean_associations(raw: DataFrame) -> DataFrame:
    """One row per distinct measurement, with how many ``copies`` it had and the ``reason`` it is unfit.

    Rows with the same pair, release, score, evidence and novelty are copies, whatever their other columns
    hold; NULLs equal each other, and so do NaNs. ``reason`` is 'null_score', 'invalid_score' (NaN or
    outside 0 to 1) or 'conflicting_pair' (another usable score of the pair in the release), in this order,
    and NULL for clean rows. Copies are counted on the map side, so a row repeated without end costs one.
    """
    rows = stage_associations(raw)
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    score = F.col("association_score")
    fault = F.when(score.isNull(), "null_score").when(F.isnan(score) | (score < 0) | (score > 1), "invalid_score")
    usable = F.count_if(F.col("reason").isNull()).over(Window.partitionBy("disease_id", "target_id", "release"))
    rows = rows.withColumn("reason", fault).withColumn("usable", usable)
    conflict = F.when(F.col("usable") > 1, "conflicting_pair")
    return rows.select(
        "disease_id", "target_id", "release", "association_score", "evidence_count", "current_novelty", "copies", F.coalesce("reason", conflict).alias("reason")
    )


def reconcile_files(manifest: DataFrame, assoc: DataFrame) -> DataFrame:
    """Every file that is listed or has rows, with its state in the manifest and what landed from it.

    Both tables are put under one another and reduced by file in one aggregation, so neither a file that
    holds much of the data nor a file on one side only needs a join. ``state``: 'unlisted', or by the best
    of its listings 'ok' (size above 0), 'empty' or 'missing' (no size). ``consistent``: rows landed if
    and only if the file is 'ok'.
    """
    listed = manifest.select("path", "release", F.lit(True).alias("listed"), F.col("size_bytes").alias("size"))
    landed = assoc.select(F.col("sourceFile").alias("path"), "release", F.lit(False).alias("listed"), F.col("landedAt").alias("landed_at"))
    files = listed.unionByName(landed, allowMissingColumns=True).groupBy("path", "release").agg(
        F.bool_or("listed").alias("listed"),
        F.max("size").alias("size"),
        F.count_if(~F.col("listed")).alias("rows_landed"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    state = F.when(~F.col("listed"), "unlisted").when(F.col("size") > 0, "ok").when(F.col("size").isNotNull(), "empty").otherwise("missing")
    consistent = F.when(F.col("state") == "unlisted", False).otherwise((F.col("state") == "ok") == (F.col("rows_landed") > 0))
    return files.withColumn("state", state).select(
        "path", "release", "state", "rows_landed", "first_landed_at", "last_landed_at", consistent.alias("consistent")
    )
