"""Build the ranked target mart and its staging layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators import checks, lookups, ranking
from rankmart.operators.phrases import words
from rankmart.plans import CURRENT_RELEASE
from rankmart.session import work_path
from rankmart.sources.tables import read_associations, read_table

log = logging.getLogger(__name__)

#: DuckDB statement of the mart, for cross-engine tests.
TARGET_RANKINGS_SQL = """
with kept as (
    select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
           evidenceCount as evidence_count, currentNovelty as current_novelty
    from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), ranked as (
    select *, rank() over (partition by disease_id order by association_score desc) as rank_within_disease
    from kept
)
select r.disease_id, coalesce(nullif(d.disease_name, ''), r.disease_id) as disease_name,
       r.target_id, coalesce(nullif(g.gene_symbol, ''), r.target_id) as gene_symbol,
       r.association_score, r.evidence_count, r.current_novelty,
       cast(r.rank_within_disease as bigint) as rank_within_disease
from ranked r
left join gene_symbols g on r.target_id = g.ensembl_id
left join disease_names d on r.disease_id = d.disease_id
where r.rank_within_disease <= 20
"""

#: DuckDB statement of the full (uncut) ranking.
RANKED_TARGETS_SQL = """
select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
       evidenceCount as evidence_count, currentNovelty as current_novelty,
       cast(rank() over (partition by diseaseId order by associationScore desc) as bigint) as rank_within_disease
from associations
where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
"""

#: DuckDB statement of the staging view.
STAGED_ASSOCIATIONS_SQL = """
select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
       evidenceCount as evidence_count, currentNovelty as current_novelty, release
from associations
"""

#: DuckDB statement of the staging data-test report.
STAGING_REPORT_SQL = """
with s as (select * from associations where release = '26.03'),
r as (
    select 'not_null_disease_id' as check_name, count(*) filter (where diseaseId is null) as failures from s
    union all select 'not_null_target_id', count(*) filter (where targetId is null) from s
    union all select 'not_null_association_score', count(*) filter (where associationScore is null) from s
    union all select 'unique_disease_id_target_id', count(*) from (
        select diseaseId, targetId from s group by diseaseId, targetId having count(*) > 1)
)
select check_name, cast(failures as bigint) as failures, case when failures = 0 then 'pass' else 'fail' end as status
from r
"""

#: DuckDB statement of the row count.
ROW_COUNT_SQL = "select count(*) as total_rows from associations"

#: DuckDB statement of the ranking of diseases merged by name.
MERGE_SYNONYMOUS_DISEASES_SQL = r"""
with kept as (
    select diseaseId as disease_id, targetId as target_id, max(associationScore) as s from associations
    where release = '26.03' and associationScore > 0.1 and evidenceCount > 2 and not isnan(associationScore) group by 1, 2
), named as (
    select disease_id, array_to_string(list_transform(regexp_extract_all(coalesce(disease_name, ''), '[\p{L}\p{M}\p{Nd}]+'), lambda x: lower(x)), ' ') as name
    from (select distinct disease_id from kept) left join disease_names using (disease_id)
), keyed as (
    select disease_id, case when name = '' then '#' || disease_id else name end as name from named
), merged as (
    select name, min(disease_id) as disease_id, list(disease_id order by disease_id) as member_ids from keyed group by name
), scores as (
    select name, target_id, max(s) as association_score, count(*) as n_members from kept join keyed using (disease_id) group by all
), ranked as (
    select *, rank() over (partition by name order by association_score desc) as rank_within_disease from scores
)
select disease_id, member_ids, target_id, association_score, n_members, rank_within_disease
from ranked join merged using (name) where rank_within_disease <= 20
"""


def mart_plan(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, k: int = ranking.TOP_K) -> DataFrame:
    """The mart as a lazy plan over the folder's tables (not written)."""
    raw = read_associations(spark, data_dir, release)
    return ranking.build_mart(raw, read_table(spark, data_dir, "gene_symbols"), read_table(spark, data_dir, "disease_names"), k)


def qualifying_rows(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """The staged rows of one release that pass the evidence filter: those that are ranked."""
    return ranking.filter_evidence(ranking.stage_associations(read_associations(spark, data_dir, release), keep_release=False))


def top_ranking(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, k: int = ranking.TOP_K) -> DataFrame:
    """The mart's rows without names: for jobs that need IDs and ranks only."""
    staged = ranking.stage_associations(read_associations(spark, data_dir, release), keep_release=False)
    return ranking.top_k_per_disease(ranking.filter_evidence(staged), k)


def staging_report(staged: DataFrame) -> DataFrame:
    """The staging data tests on snake_case rows: three not-null checks and pair uniqueness.

    The not-null counts share one scan; the uniqueness check adds one aggregation on the pair.
    """
    nulls = staged.agg(
        F.count_if(F.col("disease_id").isNull()).alias("not_null_disease_id"),
        F.count_if(F.col("target_id").isNull()).alias("not_null_target_id"),
        F.count_if(F.col("association_score").isNull()).alias("not_null_association_score"),
    )
    nulls_long = nulls.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("failures"))
                    for c in ("not_null_disease_id", "not_null_target_id", "not_null_association_score")
                ]
            )
        ).alias("r")
    ).select("r.*")
    dupes = checks.check_unique_combination(staged, ["disease_id", "target_id"]).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("unique_disease_id_target_id").alias("check_name"), "failures")
    report = nulls_long.unionByName(dupes)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def staging_quality_report(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Failure counts of the staging data tests on one release."""
    return staging_report(ranking.stage_associations(read_associations(spark, data_dir, release)))


def build_target_rankings(
    spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, k: int = ranking.TOP_K, output: str | None = None
) -> DataFrame:
    """Build the labelled top-k mart of one release and replace the mart table in full.

    Steps: read all Parquet parts of the release (nested ``timeseries`` included in the declared
    schema, pruned by the plan), stage, run the staging tests and log their failures, then write
    the mart sorted by disease and rank to ``output`` (default: a fresh folder under the session's
    checkpoint folder) and return it read back.
    """
    raw = read_associations(spark, data_dir, release)
    for row in staging_report(ranking.stage_associations(raw)).collect():
        if row["failures"]:
            log.warning("staging test %s failed on %d rows/keys", row["check_name"], row["failures"])
    mart = ranking.build_mart(
        raw, read_table(spark, data_dir, "gene_symbols"), read_table(spark, data_dir, "disease_names"), k
    )
    path = output or work_path(spark, f"target_rankings-{release}")
    ranking.write_mart(mart, path)
    return spark.read.parquet(path)


def stage_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view: every association row, measures renamed to snake_case, plus release."""
    return ranking.stage_associations(read_associations(spark, data_dir))


def rank_targets(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """Every qualifying association of one release ranked within its disease, uncut and unlabelled."""
    staged = ranking.stage_associations(read_associations(spark, data_dir, release), keep_release=False)
    ranked = ranking.rank_targets(ranking.filter_evidence(staged))
    return ranked.select(
        "disease_id", "target_id", "association_score", "evidence_count", "current_novelty", "rank_within_disease"
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any ``n`` staging rows."""
    return lookups.sample_rows(stage_associations(spark, data_dir), n)


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total number of staged association rows, all releases."""
    return lookups.row_count(read_associations(spark, data_dir).select("release"))


def merged_ranking(rows: DataFrame, disease_names: DataFrame, k: int = ranking.TOP_K) -> DataFrame:
    """Rank the targets of diseases merged by name: those whose names have the same words in the same order.

    Case, punctuation and spacing don't matter. A disease without a name, or with one that has no word, stays on
    its own. A merged disease has the smallest of its members' IDs, and of their scores for a target the largest.
    """
    scores = rows.where(~F.isnan("association_score")).groupBy("disease_id", "target_id").agg(F.max("association_score").alias("association_score"))
    names = disease_names.select("disease_id", words("disease_name").alias("name"))
    single = F.col("name").isNull() | (F.size("name") == 0)
    # No word contains a sign, so a marked ID is never taken for a name.
    named = rows.where(~F.isnan("association_score")).select("disease_id").distinct().join(names, "disease_id", "left")
    named = named.select("disease_id", F.when(single, F.array(F.concat(F.lit("#"), "disease_id"))).otherwise(F.col("name")).alias("name"))
    groups = named.groupBy("name").agg(F.array_sort(F.collect_set("disease_id")).alias("member_ids"))
    members = groups.select(F.col("member_ids")[0].alias("merged_id"), F.explode("member_ids").alias("disease_id"))
    merged = scores.join(members, "disease_id").groupBy(F.col("merged_id").alias("disease_id"), "target_id").agg(
        F.max("association_score").alias("association_score"), F.count(F.lit(1)).alias("n_members")
    )
    top = ranking.top_k_per_disease(merged, k).join(groups.withColumn("disease_id", F.col("member_ids")[0]), "disease_id")
    return top.select("disease_id", "member_ids", "target_id", "association_score", "n_members", "rank_within_disease")


def merge_synonymous_diseases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top targets of diseases that several ontologies list under different IDs."""
    return merged_ranking(qualifying_rows(spark, data_dir), read_table(spark, data_dir, "disease_names"))
