"""Publishing results by name: as a view over the plan, or as tables rebuilt in full.

A stored table is a folder of versions. A rebuild writes a new version beside the current one and then
appends one record that makes it current, so readers see the old rows or the new ones, never a mixture,
and a build cut short changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORD = "number long, version string"


def current_version(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the version that is current under ``path``; (0, None) if there is none yet."""
    try:
        latest = spark.read.schema(_RECORD).json(f"{path}/published").agg(F.max(F.struct("number", "version"))).first()[0]
    except AnalysisException:
        latest = None
    return (latest.number, f"{path}/{latest.version}") if latest else (0, None)


def publish(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version under ``path`` and return it read back. With ``split_by``,
    rows are kept in one folder per value of that column."""
    spark, version = df.sparkSession, f"version-{uuid.uuid4().hex}"
    number = current_version(spark, path)[0] + 1
    writer = df.write.partitionBy(split_by) if split_by else df.write
    writer.parquet(f"{path}/{version}")
    spark.createDataFrame([(number, version)], _RECORD).coalesce(1).write.mode("append").json(f"{path}/published")
    return spark.read.schema(df.schema).parquet(f"{path}/{version}")


def materialize(df: DataFrame, name: str, path: str | None = None, cluster_by: Sequence[str] = ()) -> DataFrame:
    """Publish ``df`` under ``name`` and return the published table.

    Without ``path`` the result is a temporary view over the plan (recomputed on each read). With ``path``
    it becomes the current version there, in place of any earlier build -- range-clustered and sorted by
    ``cluster_by`` when given, so Parquet statistics prune reads on those columns -- and the view reads
    the written files.
    """
    if path is not None:
        if cluster_by:
            df = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
        df = publish(df, path)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_split(df: DataFrame, column: str, names: Mapping[str, str], path: str) -> dict[str, DataFrame]:
    """Publish the rows of each value of ``column`` as a table of its own, by the names given for the values.

    The plan runs once, and all tables change to the new version together.
    """
    stored = publish(df, path, split_by=column)
    return {name: materialize(stored.where(F.col(column) == value).drop(column), name) for value, name in names.items()}
