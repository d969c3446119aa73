"""Continuous ingest of landing association files into the staged table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.session import work_path
from rankmart.sources.tables import ASSOCIATIONS_SCHEMA, landing_path
from rankmart.streaming.common import read_landing, run

STAGED_STREAM_SQL = """
select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
       evidenceCount as evidence_count, currentNovelty as current_novelty, release,
       sourceFile as source_file, landedAt as landed_at
from associations
"""


def stage_stream(raw: DataFrame) -> DataFrame:
    """Rename raw association columns to the staged table's snake_case names (values unchanged)."""
    return raw.select(
        F.col("diseaseId").alias("disease_id"),
        F.col("targetId").alias("target_id"),
        F.col("associationScore").alias("association_score"),
        F.col("evidenceCount").alias("evidence_count"),
        F.col("currentNovelty").alias("current_novelty"),
        "release",
        F.col("sourceFile").alias("source_file"),
        F.col("landedAt").alias("landed_at"),
    )


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    sink: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
):
    """Append every landed row once to the Parquet table at ``sink``.

    The file sink records committed files in its own log, and the checkpoint records consumed
    input files, so a stop at any point followed by a restart neither drops nor duplicates rows.
    """
    raw = read_landing(spark, source_dir, ASSOCIATIONS_SCHEMA, file_glob, max_files_per_trigger)
    writer = stage_stream(raw).writeStream.format("parquet").option("path", sink).outputMode("append")
    return run(writer, checkpoint, trigger)


def stream_ingest_associations(spark: SparkSession, data_dir: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Ingest the data folder's association files as a stream and return the staged sink."""
    root = work_path(spark, "stream_ingest")
    sink = sink or f"{root}/staged"
    ingest_stream(spark, landing_path(data_dir, "associations"), sink, checkpoint or f"{root}/checkpoint")
    return spark.read.parquet(sink)
