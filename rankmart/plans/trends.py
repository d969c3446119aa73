"""How rankings and scores developed over the releases and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.operators import ranking, stats
from rankmart.plans import CURRENT_RELEASE
from rankmart.session import stored, work_path
from rankmart.sources.tables import read_associations, read_table

RANKING_TENURE_SQL = """
with calendar as (
    select release, row_number() over (order by published_at, release) as pos
    from (select release, min(published_at) as published_at from releases group by release)
), ranked as (
    select c.pos, diseaseId as disease_id, targetId as target_id,
           rank() over (partition by c.pos, diseaseId order by associationScore desc) as r
    from associations a join calendar c on a.release = c.release
    where associationScore > 0.1 and evidenceCount > 2
), best as (
    select disease_id, target_id, pos, min(r) as r from ranked where r <= 20 group by all
), runs as (
    select *, pos - row_number() over (partition by disease_id, target_id order by pos) as run from best
), spans as (
    select disease_id, target_id, min(pos) as first_pos, max(pos) as last_pos, count(*) as n_releases, min(r) as best_rank
    from runs group by disease_id, target_id, run
)
select disease_id, target_id, f.release as entered_release, l.release as left_release, n_releases, best_rank
from spans join calendar f on f.pos = first_pos left join calendar l on l.pos = last_pos + 1
"""
SCORE_TRENDS_SQL = """
with points as (
    select distinct diseaseId as disease_id, targetId as target_id, p.year as year, p.year - 2000 as x, p.associationScore as score
    from associations, unnest(timeseries) as t(p)
    where release = '26.03' and p.year is not null and isfinite(p.associationScore)
), units as (
    select *, cast(round(score * 1e12) as hugeint) as y from points
), sums as (
    select disease_id, target_id, count(*) as n_points, min(year) as first_year, max(year) as last_year,
           count(*) * sum(x * y) - sum(x) * sum(y) as a, 1000 * (count(*) * sum(x * x) - sum(x) * sum(x)) as b
    from units group by 1, 2 having min(year) < max(year)
)
select disease_id, target_id, n_points, first_year, last_year, sign(a) * ((2 * abs(a) + b) // (2 * b)) / 1e9 as slope from sums
"""


DETECT_SCORE_SHIFT_SQL = """
with calendar as (
    select release, row_number() over (order by published_at, release) as pos from releases
), pairs as (
    select c.pos, diseaseId as disease_id, targetId as target_id, max(associationScore) as s
    from associations a join calendar c on a.release = c.release
    where associationScore is not null and not isnan(associationScore) group by all
), both_sides as (
    select pos, disease_id, s, 1 as now, 0 as before from pairs
    union all select pos + 1, disease_id, s, 0, 1 from pairs
), counts as (
    select pos, disease_id, false as whole, s, sum(now) as now, sum(before) as before from both_sides group by all
    union all select pos, '', true, s, sum(now), sum(before) from both_sides group by all
), running as (
    select pos, whole, disease_id, sum(now) over up as a, sum(before) over up as b, sum(now) over whole_group as n, sum(before) over whole_group as m
    from counts
    window up as (partition by pos, whole, disease_id order by s), whole_group as (partition by pos, whole, disease_id)
), shifts as (
    select pos, whole, disease_id, n, m, max(abs(a / n - b / m)) as shift from running where n > 0 and m > 0 group by all
)
select c.release, d.disease_id, d.n::bigint as n_scores, d.m::bigint as n_scores_before, d.shift as disease_shift, w.shift as release_shift
from shifts d join shifts w on d.pos = w.pos and w.whole and not d.whole join calendar c on c.pos = d.pos
"""


def release_calendar(releases: DataFrame) -> DataFrame:
    """All releases as one array ``calendar`` of (published_at, release), by publication, then name. There are
    few: one for each time that data are published."""
    dates = releases.groupBy("release").agg(F.min("published_at").alias("published_at"))
    return dates.agg(F.array_sort(F.collect_list(F.struct("published_at", "release"))).alias("calendar"))


def top_k_per_release(assoc: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """The top-k ranking of every release in ``assoc``."""
    staged = ranking.filter_evidence(ranking.stage_associations(assoc))
    best_first = Window.partitionBy("release", "disease_id").orderBy(F.desc("association_score"))
    return staged.withColumn("rank_within_disease", F.rank().over(best_first).cast("long")).where(F.col("rank_within_disease") <= k)


def store_rankings(assoc: DataFrame, path: str, k: int = ranking.TOP_K) -> DataFrame:
    """Write the top-k ranking of every release in ``assoc``, one folder per release, and return all that is
    stored. Only the releases given are replaced, so a late file costs one release and not the history."""
    top = top_k_per_release(assoc, k)
    top.write.partitionBy("release").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return assoc.sparkSession.read.schema(top.schema).parquet(path)


def tenures(rankings: DataFrame, releases: DataFrame) -> DataFrame:
    """Unbroken runs of successive releases in which a pair was ranked.

    Releases follow each other by publication, then name; one without rows keeps its place, and rankings of
    unlisted releases are left out. ``left_release`` is the first release after the run, NULL while the run
    lasts.
    """
    names = release_calendar(releases).select(F.col("calendar.release").alias("names"))
    calendar = names.select(F.posexplode("names").alias("pos", "release"))
    best = rankings.join(F.broadcast(calendar), "release").groupBy("disease_id", "target_id", "pos").agg(F.min("rank_within_disease").alias("rank"))
    run = F.col("pos") - F.row_number().over(Window.partitionBy("disease_id", "target_id").orderBy("pos"))
    spans = best.withColumn("run", run).groupBy("disease_id", "target_id", "run").agg(
        F.min("pos").alias("first"), F.max("pos").alias("last"), F.count(F.lit(1)).alias("n_releases"), F.min("rank").alias("best_rank")
    )
    at = names.scalar()
    return spans.select(
        "disease_id", "target_id", F.get(at, F.col("first")).alias("entered_release"), F.get(at, F.col("last") + 1).alias("left_release"), "n_releases", "best_rank"
    )


def ranking_tenure(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Rank every release and report when each target entered and left its disease's top 20."""
    rankings = store_rankings(read_associations(spark, data_dir), output or work_path(spark, "rankings"))
    return tenures(rankings, read_table(spark, data_dir, "releases"))


def score_trends(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """The yearly change of each pair's score over its recorded history: a least-squares line's slope,
    rounded to nine decimals.

    Repeated points count once, pairs with points in a single year have no trend. The slope comes from sums
    that are merged from partial ones, so a pair's history is never collected. They are decimal (scores to
    twelve places), and thus the same in any order of the rows.
    """
    points = read_associations(spark, data_dir, release).select(
        F.col("diseaseId").alias("disease_id"), F.col("targetId").alias("target_id"), F.inline("timeseries")
    ).select("disease_id", "target_id", "year", F.col("associationScore").alias("score"))
    finite = F.col("score").isNotNull() & (F.abs("score") < float("inf"))
    points = points.where(F.col("year").isNotNull() & finite).distinct()
    x, y = F.col("year") - 2000, F.col("score").cast("decimal(20,12)")
    sums = points.groupBy("disease_id", "target_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.sum(x).alias("x"), F.sum(x * x).alias("xx"), F.sum(y).alias("y"), F.sum(x.cast("decimal(6,0)") * y).alias("xy"),
    )
    # Narrow types keep all twelve places in the products.
    n, x = F.col("n_points").cast("decimal(8,0)"), F.col("x").cast("decimal(8,0)")
    up = n * F.col("xy").cast("decimal(24,12)") - x * F.col("y").cast("decimal(24,12)")
    across = F.col("n_points") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.round(up / across.cast("decimal(14,0)"), 9).cast("double")
    return sums.where("first_year < last_year").select("disease_id", "target_id", "n_points", "first_year", "last_year", slope.alias("slope"))


def score_shifts(assoc: DataFrame, releases: DataFrame) -> DataFrame:
    """How far the scores of each disease, and of a whole release, moved since the release before.

    A pair counts once per release, with its largest score; NULL and NaN are no scores. The shift is the
    greatest difference between the shares of scores up to any value. Diseases without scores in either of two
    successive releases give no row.
    """
    calendar = release_calendar(releases).select(F.posexplode("calendar.release").alias("pos", "release"))
    scored = assoc.where(F.col("associationScore").isNotNull() & ~F.isnan("associationScore")).join(F.broadcast(calendar), "release")
    pairs = scored.groupBy("pos", F.col("diseaseId").alias("disease_id"), "targetId").agg(F.max("associationScore").alias("score"))
    counts = pairs.groupBy("pos", "disease_id", "score").agg(F.count(F.lit(1)).alias("n"))
    # Every count serves twice: for its own release and as the past of the next one; and in two groups: its
    # disease and the whole release.
    none = F.lit(0).cast("long")
    sides = F.array(F.struct("pos", F.col("n").alias("now"), none.alias("before")), F.struct((F.col("pos") + 1).alias("pos"), none.alias("now"), F.col("n").alias("before")))
    groups = F.array(F.struct(F.lit(False).alias("whole"), "disease_id"), F.struct(F.lit(True).alias("whole"), F.lit("").alias("disease_id")))
    each = counts.select("score", F.inline(sides), groups.alias("groups")).select("score", "pos", "now", "before", F.inline("groups"))
    key = ["pos", "whole", "disease_id"]
    each = each.groupBy(*key, "score").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    shifts = stored(stats.distribution_shift(each, key, "score", "now", "before"), "shifts")
    whole = shifts.where("whole").select("pos", F.col("shift").alias("release_shift"))
    out = shifts.where("not whole").join(F.broadcast(whole), "pos").join(F.broadcast(calendar), "pos")
    return out.select("release", "disease_id", F.col("n_now").alias("n_scores"), F.col("n_before").alias("n_scores_before"), F.col("shift").alias("disease_shift"), "release_shift")


def detect_score_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recalibrated scores: the shift of every disease and release against the release before."""
    return score_shifts(read_associations(spark, data_dir), read_table(spark, data_dir, "releases"))
