"""Analytics over the current release: sketches, histograms, frequent targets, flattened
history, the disease-target graph and learned score models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.functions.scalar import haversine_distance
from rankmart.operators import graph, learn, ranking, stats
from rankmart.plans import CURRENT_RELEASE
from rankmart.plans.mart import rank_targets
from rankmart.session import stored
from rankmart.sources.tables import read_associations, read_table

SCORE_HISTOGRAM_BY_DISEASE_SQL = """
select diseaseId as disease_id,
       cast(case when associationScore < 0 then 0 when associationScore >= 1 then 11
                 else floor(associationScore * 10) + 1 end as bigint) as bucket,
       count(*) as n_rows
from associations where release = '26.03' and associationScore is not null
group by 1, 2
"""
EXPLODE_SCORE_TIMESERIES_SQL = """
select diseaseId, targetId, release, cast(t.pos as integer) as pos, t.p.year as year,
       t.p.associationScore as score, t.p.novelty as novelty
from associations,
     unnest(list_transform(timeseries, lambda x, i: {'pos': i, 'p': x})) as u(t)
"""
APPROX_SCORE_QUANTILES_SQL = """
with s as (
    select diseaseId as disease_id, associationScore as v from associations
    where release = '26.03' and associationScore is not null and not isnan(associationScore)
), c as (select disease_id, v, count(*) as n from s group by 1, 2
), cum as (
    select disease_id, v,
           sum(n) over (partition by disease_id order by v rows between unbounded preceding and current row) as upto,
           sum(n) over (partition by disease_id) as total
    from c
)
select disease_id, cast(any_value(total) as bigint) as n_scores,
       arg_min(v, [abs(upto - cast(0.5 as double) * total), v]) as p50,
       arg_min(v, [abs(upto - cast(0.9 as double) * total), v]) as p90
from cum group by disease_id
"""
TARGET_COMPONENTS_SQL = """
with recursive e as (
    select distinct diseaseId as d, targetId as t from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), nodes as (
    select 'disease' as kind, d as id from e union select 'target', t from e
), adj as (
    select 'disease' as k1, d as i1, 'target' as k2, t as i2 from e
    union all select 'target', t, 'disease', d from e
), reach(kind, id, rkind, rid) as (
    select kind, id, kind, id from nodes
    union
    select r.kind, r.id, a.k2, a.i2 from reach r join adj a on r.rkind = a.k1 and r.rid = a.i1
)
select kind as node_kind, id as node_id, min(rid) as component_id, count(*) as component_size
from reach group by kind, id
"""
FREQUENT_TARGETS_SQL = """
with c as (
    select targetId as target_id, count(distinct diseaseId) as n_diseases from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2 group by 1
)
select cast(row_number() over (order by n_diseases desc, target_id) as integer) as position, target_id, n_diseases
from c order by n_diseases desc, target_id limit 100
"""


def _current(spark, data_dir, release):
    return read_associations(spark, data_dir, release)


def _qualifying(spark, data_dir, release):
    staged = ranking.stage_associations(_current(spark, data_dir, release), keep_release=False)
    return ranking.filter_evidence(staged)


def approx_distinct_targets_per_disease(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Approximate number of distinct targets per disease in one release."""
    a = _current(spark, data_dir, release).select(F.col("diseaseId").alias("disease_id"), "targetId")
    return stats.approx_distinct_per_group(a, "disease_id", "targetId", "approx_targets")


def approx_score_quantiles(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Median and 90th percentile of scores per disease in one release.

    Picked by exact cumulative counts (well within the allowed rank error), since a sketch can
    land on a block of tied scores whose count overshoots the target rank.
    """
    a = _current(spark, data_dir, release).select(F.col("diseaseId").alias("disease_id"), "associationScore")
    return stats.rank_quantiles_per_group(a, "disease_id", "associationScore", {"p50": 0.5, "p90": 0.9})


def frequent_targets(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, top: int = 100) -> DataFrame:
    """Targets that qualify for the most distinct diseases in one release (top 100)."""
    top_list = stats.frequent_values(_qualifying(spark, data_dir, release), "target_id", "disease_id", top)
    w = Window.orderBy(F.desc("n"), F.asc("target_id"))
    # The window runs over the already-limited top list (at most ``top`` rows).
    return top_list.select(
        F.row_number().over(w).cast("int").alias("position"), "target_id", F.col("n").alias("n_diseases")
    )


def score_histogram_by_disease(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Per disease, scores of one release in ten equal-width buckets plus underflow and overflow."""
    a = _current(spark, data_dir, release).select(F.col("diseaseId").alias("disease_id"), "associationScore")
    return stats.histogram_per_group(a, "disease_id", "associationScore", 0.0, 1.0, 10)


def explode_score_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested yearly score history as one row per association row and year point."""
    return stats.explode_timeseries(read_associations(spark, data_dir), ["diseaseId", "targetId", "release"])


def qualifying_edges(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Distinct (disease_id, target_id) pairs of one release that pass the evidence filter,
    weighted by their largest score (NaN scores left out)."""
    q = _qualifying(spark, data_dir, release).where(~F.isnan("association_score"))
    return q.groupBy("disease_id", "target_id").agg(F.max("association_score").alias("weight"))


def target_components(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Connected components of the qualifying disease-target graph of one release."""
    edges = _qualifying(spark, data_dir, release).select("disease_id", "target_id")
    return graph.bipartite_components(edges)


def disease_target_pagerank(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, tol: float = 1e-10) -> DataFrame:
    """Score-weighted PageRank of diseases and targets over the qualifying graph of one release."""
    return graph.bipartite_pagerank(qualifying_edges(spark, data_dir, release), tol=tol)


def panel_scores(panel: DataFrame) -> DataFrame:
    """One observed score per pair of a screening panel: the mean of those of its scores that lie from 0 to 1."""
    valid = panel.where(F.col("associationScore").between(0.0, 1.0))
    return valid.groupBy(F.col("diseaseId").alias("disease_id"), F.col("targetId").alias("target_id")).agg(F.avg("associationScore").alias("score"))


def predict_missing_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores predicted for the pairs that the screening panel has not covered, to choose what to screen next."""
    return learn.predict_unobserved(stored(panel_scores(read_table(spark, data_dir, "panel_scores")), "panel"))


def cluster_diseases(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, k: int = 8) -> DataFrame:
    """Diseases grouped into ``k`` clusters by the similarity of their target score profiles."""
    model, diseases, _ = learn.fit_factors(learn.pair_scores(read_associations(spark, data_dir, release)))
    return learn.cluster_profiles(model, diseases, k)


TRADE_LANE_DISTANCES_SQL = """
with lanes as (
    select s.s_nationkey as a, c.c_nationkey as b, count(*) as n_lines
    from lineitem l
    join supplier s on l.l_suppkey = s.s_suppkey
    join orders o on l.l_orderkey = o.o_orderkey
    join customer c on o.o_custkey = c.c_custkey
    where s.s_nationkey in (select n_nationkey from nation) and c.c_nationkey in (select n_nationkey from nation)
    group by 1, 2)
select a::bigint as supplier_nation, b::bigint as customer_nation, n_lines,
       2 * 3961 * asin(sqrt(pow(sin(radians(7 * (b - a)) / 2), 2)
           + cos(radians(7 * a - 84)) * cos(radians(7 * b - 84)) * pow(sin(radians(14 * (b - a)) / 2), 2))) * 1.60934 as distance_km
from lanes
"""


def trade_lane_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and great-circle distance for every pair of nations with trade between them.

    Lines are counted by supplier and order first, so the joins carry few rows; a nation's key
    places it on the map.
    """
    nations = read_table(spark, data_dir, "nation").select("n_nationkey").distinct()
    suppliers = read_table(spark, data_dir, "supplier").select(F.col("s_suppkey").alias("l_suppkey"), F.col("s_nationkey").alias("a"))
    customers = read_table(spark, data_dir, "customer").select(F.col("c_custkey").alias("o_custkey"), F.col("c_nationkey").alias("b"))
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey").join(customers, "o_custkey")
    lines = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey").join(suppliers, "l_suppkey").join(orders, "l_orderkey")
    lanes = lines.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_lines"))
    lanes = lanes.join(nations.toDF("a"), "a", "left_semi").join(nations.toDF("b"), "b", "left_semi")

    def place(key: str) -> tuple:
        return 7 * F.col(key) - 84, 14 * F.col(key) - 170

    return lanes.select(
        F.col("a").cast("long").alias("supplier_nation"), F.col("b").cast("long").alias("customer_nation"), "n_lines",
        haversine_distance(*place("a"), *place("b"), unit="km").alias("distance_km"),
    )


TARGET_PROFILES_SQL = """
with qualifying as (
    select distinct diseaseId as disease_id, targetId as target_id, associationScore as s
    from associations where release = '26.03' and associationScore > 0.1 and evidenceCount > 2),
counted as (
    select diseaseId as disease_id, associationScore as s, count(*) as n
    from associations where release = '26.03' and associationScore > 0.1 and evidenceCount > 2 group by 1, 2),
ranks as (
    select disease_id, s, 1 + coalesce(sum(n) over (partition by disease_id order by s desc rows between unbounded preceding and 1 preceding), 0) as r
    from counted),
best as (
    select q.target_id, q.disease_id, min(r.r) as r from qualifying q join ranks r on q.disease_id = r.disease_id and q.s = r.s group by 1, 2),
tops as (select target_id, min(r) as best_rank from best group by 1)
select b.target_id, coalesce(nullif(any_value(g.gene_symbol), ''), b.target_id) as gene_symbol, count(*) as n_diseases,
       count(*) filter (where b.r <= 20) as n_top20, any_value(t.best_rank)::bigint as best_rank,
       list(b.disease_id order by b.disease_id) filter (where b.r = t.best_rank) as best_diseases
from best b join tops t on b.target_id = t.target_id left join gene_symbols g on b.target_id = g.ensembl_id
group by b.target_id
"""


def target_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target of the current ranking: its diseases, how often it is in a top 20, and where it
    ranks best (with every disease that ties for that rank)."""
    best = rank_targets(spark, data_dir).groupBy("target_id", "disease_id").agg(F.min("rank_within_disease").alias("r"))
    per_rank = best.groupBy("target_id", "r").agg(F.count(F.lit(1)).alias("n"))
    totals = per_rank.groupBy("target_id").agg(
        F.sum("n").alias("n_diseases"), F.sum(F.when(F.col("r") <= 20, F.col("n")).otherwise(0)).alias("n_top20"), F.min("r").cast("long").alias("best_rank")
    )
    where = best.join(totals, "target_id").where("r = best_rank").groupBy("target_id").agg(F.array_sort(F.collect_list("disease_id")).alias("best_diseases"))
    names = read_table(spark, data_dir, "gene_symbols").select(F.col("ensembl_id").alias("target_id"), F.nullif("gene_symbol", F.lit("")).alias("symbol"))
    out = totals.join(where, "target_id").join(names, "target_id", "left")
    return out.select("target_id", F.coalesce("symbol", "target_id").alias("gene_symbol"), "n_diseases", "n_top20", "best_rank", "best_diseases")
