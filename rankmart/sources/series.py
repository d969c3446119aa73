"""Generated series: integers and calendar spines, built with ``spark.range`` (distributed)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.scalar import intervals_between


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """``generated_number`` = 1..upper_bound as bigint; a bound <= 0 is an error."""
    n = int(upper_bound)
    if n <= 0:
        raise ValueError(f"generate_series needs a positive upper bound, got {n}")
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def date_spine(spark: SparkSession, datepart: str, start_date, end_date) -> DataFrame:
    """One row per ``datepart`` period from start (included) to end (excluded), in ``date_<datepart>``.

    The number of periods is the count of period boundaries crossed between the truncated ends
    (weeks cross at Mondays); row i is start + i periods. An empty span is an error.
    """
    def lit(v):
        if isinstance(v, dt.datetime):
            return F.lit(v.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        return F.lit(str(v)).cast("timestamp_ntz")

    start, end = lit(start_date), lit(end_date)
    n = spark.range(1).select(intervals_between(start, end, datepart)).first()[0]
    if n is None or n <= 0:
        raise ValueError(f"empty date spine from {start_date} to {end_date}")
    periods = spark.range(n).select(F.timestamp_add(datepart.upper(), F.col("id"), start).alias("_t"))
    return periods.select(F.to_date("_t").alias(f"date_{datepart.lower()}"))
