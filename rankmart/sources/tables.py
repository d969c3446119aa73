"""Reading the release tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a folder of
part files). Readers never infer what they can declare: the association schema is fixed here so that
streaming reads and batch reads agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESERIES_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("associationScore", T.DoubleType()),
            T.StructField("novelty", T.DoubleType()),
        ]
    )
)

ASSOCIATIONS_SCHEMA = T.StructType(
    [
        T.StructField("diseaseId", T.StringType()),
        T.StructField("targetId", T.StringType()),
        T.StructField("associationScore", T.DoubleType()),
        T.StructField("evidenceCount", T.LongType()),
        T.StructField("currentNovelty", T.DoubleType()),
        T.StructField("timeseries", TIMESERIES_TYPE),
        T.StructField("release", T.StringType()),
        T.StructField("sourceFile", T.StringType()),
        T.StructField("landedAt", T.TimestampNTZType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_ids", T.ArrayType(T.StringType())),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)

TABLES = (
    "associations",
    "gene_symbols",
    "disease_names",
    "gene_responses",
    "disease_responses",
    "agent_answers",
    "releases",
    "release_files",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landing_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for streams, which find both a single file and a folder of parts
    only through a pattern."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_associations(spark: SparkSession, path: str) -> DataFrame:
    """Read every ``*.parquet`` part under ``path`` as one association table.

    The schema is declared, so no footer is sampled for inference and the nested ``timeseries``
    column keeps its type even when a part holds only NULLs. Column pruning and filters on
    ``release`` reach the Parquet scan.
    """
    return spark.read.schema(ASSOCIATIONS_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(path)


def read_associations(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """Association rows of a data folder, optionally restricted to one release."""
    raw = scan_associations(spark, table_path(data_dir, "associations"))
    if release is not None:
        raw = raw.where(raw["release"] == release)
    return raw
