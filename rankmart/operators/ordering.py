"""Order-dependent building blocks that never gather a whole group in one task.

A window with a partition key puts each key's rows in one task, and a window without one puts the
whole table there. When one key may hold a large share of all rows, the helpers here instead
range-partition on (group, order): Spark's range partitioner splits a hot group across many tasks
while keeping equal sort keys together. Each task computes local running totals, and a small table
of per-(task, group) totals -- at most (tasks + groups) rows -- supplies the offsets. The
range-partitioned rows are checkpointed, so the partition each row belongs to is fixed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankmart.session import checkpoint_root


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def exclusive_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, str],
    num_partitions: int | None = None,
) -> DataFrame:
    """For each ``out: value`` of ``sums``, add the sum of ``value`` over the rows of the same group that come
    strictly before.

    ``order`` must be a total order within each group (no two rows share all sort keys); callers
    aggregate ties away first. Work is spread by range partitioning, so a hot group is split.
    """
    n = num_partitions or _partitions(df)
    checkpoint_root(df.sparkSession)
    # The range bounds are sampled from the input, whose row order after a shuffle may vary, so
    # the partition assignment is materialised once (a reliable checkpoint in the session's
    # checkpoint folder) and both the local sums and the totals read that same assignment.
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumns({f"_local_{out}": F.coalesce(F.sum(value).over(before), F.lit(0)) for out, value in sums.items()})
    totals = ranged.groupBy("_part", *group_cols).agg(*[F.sum(value).alias(f"_total_{out}") for out, value in sums.items()])
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *group_cols, *[F.coalesce(F.sum(f"_total_{out}").over(earlier), F.lit(0)).alias(f"_offset_{out}") for out in sums])
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumns({out: (F.col(f"_offset_{out}") + F.col(f"_local_{out}")).cast("long") for out in sums})
        .drop("_part", *[f"_{kind}_{out}" for kind in ("local", "offset") for out in sums])
    )


def exclusive_running_sum(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], value: str, out: str, num_partitions: int | None = None
) -> DataFrame:
    """``exclusive_running_sums`` of a single value."""
    return exclusive_running_sums(df, group_cols, order, {out: value}, num_partitions)


def with_row_index(df: DataFrame, order: Sequence[Column], out: str = "row_index", group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 0-based position of each row in ``order`` (within ``group_cols`` when given).

    ``order`` must be total. Unlike ``row_number()`` over an unpartitioned window, no task sees more
    than its range partition.
    """
    ones = df.withColumn("_one", F.lit(1))
    return exclusive_running_sum(ones, group_cols, order, "_one", out).drop("_one")


def rank_desc(df: DataFrame, group_col: str, score_col: str, out: str) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY group ORDER BY score DESC)`` as a bigint column, skew-safe.

    rank = 1 + number of rows of the group with a strictly greater score, so ties share a rank and
    leave gaps. Rows are first reduced to one per (group, score) with map-side partial counts; the
    running count over distinct scores is range-partitioned; ranks are joined back on
    (group, score). Rows with a NULL score get a NULL rank. NaN ranks above every number.
    """
    counts = (
        df.where(F.col(score_col).isNotNull())
        .groupBy(group_col, score_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    greater = exclusive_running_sum(counts, [group_col], [F.col(score_col).desc()], "_n", "_greater").select(
        group_col, score_col, (F.col("_greater") + 1).alias(out)
    )
    return df.join(greater, [group_col, score_col], "left")
