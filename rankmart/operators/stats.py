"""Per-disease statistics over association rows: sketches, histograms, frequent targets and
the flattened yearly history. Aggregations combine map-side, so a disease holding a large share
of all rows is reduced to one partial state per task before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.functions.scalar import width_bucket
from rankmart.operators.ordering import exclusive_running_sum, exclusive_running_sums

#: Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
#: Accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_group(df: DataFrame, group_col: str, value_col: str, out: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate count of distinct non-NULL values per group (HyperLogLog++, fixed-size state)."""
    return df.groupBy(group_col).agg(F.approx_count_distinct(value_col, rsd).cast("long").alias(out))


def approx_quantiles_per_group(
    df: DataFrame, group_col: str, value_col: str, quantiles: dict[str, float], accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Exact count and approximate quantiles (members of the data) of non-NULL, non-NaN values per group."""
    v = F.col(value_col)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    probs = list(quantiles.values())
    agg = clean.groupBy(group_col).agg(
        F.count(F.lit(1)).alias("n_scores"), F.percentile_approx(v, probs, accuracy).alias("_q")
    )
    return agg.select(group_col, "n_scores", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])


def rank_quantiles_per_group(df: DataFrame, group_col: str, value_col: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact count and, per quantile q, the member v of the group's non-NULL, non-NaN values whose
    count of values <= v is closest to q * n (ties to the smaller value).

    Unlike a sketch, this respects ties: when a block of equal values straddles the target rank,
    the neighbour whose cumulative count is nearer is chosen. Values are reduced to distinct
    (group, value) counts with map-side combining, cumulative counts come from the range
    partitioned running sum (a hot group is split across tasks), and the pick per group is a
    ``min_by`` aggregation.
    """
    v = F.col(value_col)
    clean = df.where(v.isNotNull() & ~F.isnan(v))
    counts = clean.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("_n"))
    cum = exclusive_running_sum(counts, [group_col], [F.col(value_col).asc()], "_n", "_before").withColumn(
        "_upto", F.col("_before") + F.col("_n")
    )
    totals = counts.groupBy(group_col).agg(F.sum("_n").alias("n_scores"))
    joined = cum.join(totals, group_col)
    picks = [
        F.min_by(F.col(value_col), F.struct(F.abs(F.col("_upto") - F.lit(q) * F.col("n_scores")), F.col(value_col))).alias(name)
        for name, q in quantiles.items()
    ]
    return joined.groupBy(group_col).agg(F.first("n_scores").cast("long").alias("n_scores"), *picks)


def histogram_per_group(df: DataFrame, group_col: str, value_col: str, lo: float, hi: float, buckets: int) -> DataFrame:
    """Rows per (group, equal-width bucket) with underflow 0 and overflow buckets + 1; NULLs left out."""
    b = width_bucket(value_col, lo, hi, buckets)
    return df.where(F.col(value_col).isNotNull()).groupBy(group_col, b.alias("bucket")).agg(F.count(F.lit(1)).alias("n_rows"))


def frequent_values(df: DataFrame, key_col: str, distinct_col: str, top: int = 100) -> DataFrame:
    """Keys with the most distinct ``distinct_col`` values, ranked (ties by key), first ``top``.

    The distinct count is exact: (key, value) pairs are deduplicated with partial aggregation,
    then counted per key; only the final top list is sorted.
    """
    pairs = df.select(key_col, distinct_col).distinct()
    counts = pairs.groupBy(key_col).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc(key_col)).limit(int(top))


def explode_timeseries(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``timeseries`` (1-based ``pos``); NULL or empty lists give none and a
    NULL element gives a row of NULLs."""
    e = df.select(*keep, F.posexplode("timeseries").alias("pos", "p"))
    return e.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("pos"),
        F.col("p.year").alias("year"),
        F.col("p.associationScore").alias("score"),
        F.col("p.novelty").alias("novelty"),
    )


def distribution_shift(counts: DataFrame, group_cols: list[str], value_col: str, now_col: str, before_col: str) -> DataFrame:
    """How far two distributions of a value lie apart, per group: the greatest difference between their
    shares of values up to any point (the two-sample Kolmogorov-Smirnov distance).

    ``counts`` has one row per group and distinct value, with its number of occurrences in either
    distribution. Output: ``(*group_cols, n_now, n_before, shift)``, for groups with values in both. Running
    counts are range-partitioned, so a group may hold most of the rows.
    """
    totals = counts.groupBy(*group_cols).agg(F.sum(now_col).alias("n_now"), F.sum(before_col).alias("n_before")).where("n_now > 0 and n_before > 0")
    running = exclusive_running_sums(counts, group_cols, [F.col(value_col).asc()], {"_now": now_col, "_before": before_col})
    gap = F.abs((F.col("_now") + F.col(now_col)) / F.col("n_now") - (F.col("_before") + F.col(before_col)) / F.col("n_before"))
    return running.join(totals, group_cols).groupBy(*group_cols, "n_now", "n_before").agg(F.max(gap).alias("shift"))


def hypergeometric_tail(overlap: Column, drawn: Column, marked: Column, total: Column) -> Column:
    """Probability that ``drawn`` items, taken at random from ``total`` without replacement, include at least
    ``overlap`` (1 or more) of the ``marked`` ones.

    The first term is a product of ``drawn`` ratios, summed as logarithms; each further term follows from the
    one before it.
    """

    def double(c: Column) -> Column:
        return c.cast("double")

    k, n, m, t = (double(c) for c in (overlap, drawn, marked, total))

    def factor(i: Column) -> Column:
        # Draw i (from 0): the first k hit marked items, in any of n-over-k orders, the others miss.
        hit = (m - i) * (n - i) / (i + 1)
        return F.ln(F.when(i < k, hit).otherwise(t - m - i + k) / (t - i))

    first = F.aggregate(F.sequence(F.lit(0).cast("long"), drawn - 1), F.lit(0.0), lambda s, i: s + factor(double(i)))

    def step(s: Column, i: Column) -> Column:
        i = double(i)
        term = s["term"] * (m - i) * (n - i) / ((i + 1) * (t - m - n + i + 1))
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    last = F.least(drawn, marked)
    more = F.when(last > overlap, F.sequence(overlap, last - 1)).otherwise(F.array().cast("array<bigint>"))
    ratio = F.aggregate(more, F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")), step, lambda s: s["sum"])
    return F.least(F.lit(1.0), F.exp(first) * ratio)
