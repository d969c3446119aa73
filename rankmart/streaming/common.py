"""Shared streaming plumbing: reading a landing folder and running a query to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def read_landing(
    spark: SparkSession, source_dir: str, schema: T.StructType, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing anywhere under ``source_dir`` (matching ``file_glob``),
    e.g. one sub-folder per release."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None):
    """Start ``writer`` with ``checkpoint``; with the default trigger, wait until all input is consumed."""
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", checkpoint).trigger(**trig).start()
    if "availableNow" in trig or "once" in trig:
        query.awaitTermination()
    return query
