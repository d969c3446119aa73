"""Seed dictionaries as headed CSV: read with declared string types, written sorted and in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def seed_schema(id_col: str, name_col: str) -> T.StructType:
    return T.StructType([T.StructField(id_col, T.StringType()), T.StructField(name_col, T.StringType())])


def read_seed(spark: SparkSession, path: str, id_col: str, name_col: str) -> DataFrame:
    """Read a two-column headed CSV seed; an empty field becomes NULL."""
    return spark.read.csv(
        path, schema=seed_schema(id_col, name_col), header=True, escape='"', multiLine=True, enforceSchema=False
    )


def write_seed(df: DataFrame, path: str, id_col: str) -> None:
    """Replace the CSV seed at ``path``: headed, globally sorted by ID, empty names as empty fields.

    Values are written exactly (no trimming); fields with quotes, commas or newlines are quoted.
    The sort range-partitions the rows, so the part files read in ID order.
    """
    (
        df.orderBy(id_col)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
