"""Running monitor of qualifying associations per release and disease."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators import ranking
from rankmart.session import work_path
from rankmart.sources.tables import ASSOCIATIONS_SCHEMA, landing_path
from rankmart.streaming.common import read_landing, run

QUALIFYING_COUNTS_SQL = """
select release, diseaseId as disease_id, count(*) as qualifying_rows, max(associationScore) as max_score
from associations where associationScore > 0.1 and evidenceCount > 2
group by 1, 2
"""


def qualifying_counts(raw: DataFrame) -> DataFrame:
    """Per (release, disease): rows passing the evidence filter and their best score.

    No watermark: every row counts whatever its landing time. State holds one small aggregate
    per (release, disease).
    """
    staged = ranking.filter_evidence(ranking.stage_associations(raw))
    return staged.groupBy("release", "disease_id").agg(
        F.count(F.lit(1)).alias("qualifying_rows"), F.max("association_score").alias("max_score")
    )


def monitor_stream(spark: SparkSession, source_dir: str, table: str, checkpoint: str, file_glob: str = "*.parquet", trigger: dict | None = None):
    """Keep ``table`` equal to the running counts; each micro-batch replaces it with the full
    (small) aggregate, so a replayed batch after a restart rewrites the same result."""

    def publish(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    counts = qualifying_counts(read_landing(spark, source_dir, ASSOCIATIONS_SCHEMA, file_glob))
    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return run(writer, checkpoint, trigger)


def stream_qualifying_counts(spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the monitor over the data folder's association files and return its table."""
    root = work_path(spark, "stream_qualifying")
    table = table or f"{root}/counts"
    monitor_stream(spark, landing_path(data_dir, "associations"), table, checkpoint or f"{root}/checkpoint")
    return spark.read.parquet(table)
