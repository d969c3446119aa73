"""The assistant's and dashboard's lookups over the mart of the current release.

The mart is taken as a plan (``mart_plan``), so a lookup of one disease prunes to that disease
at the Parquet scan; a deployment that stores the mart passes the stored table to
``rankmart.operators.lookups`` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmart.operators import lookups, ranking
from rankmart.plans import CURRENT_RELEASE
from rankmart.plans.mart import mart_plan, top_ranking
from rankmart.sources.tables import read_associations

#: Disease the example lookups ask about.
EXAMPLE_DISEASE = "EFO_9000000"

#: DuckDB common table expressions ending in `mart`, the labelled top-20 mart of release 26.03.
MART_CTE_SQL = """
with kept as (
    select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
           evidenceCount as evidence_count, currentNovelty as current_novelty
    from associations where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
), ranked as (
    select *, rank() over (partition by disease_id order by association_score desc) as rank_within_disease from kept
), mart as (
    select r.disease_id, coalesce(nullif(d.disease_name, ''), r.disease_id) as disease_name, r.target_id,
           coalesce(nullif(g.gene_symbol, ''), r.target_id) as gene_symbol, r.association_score,
           r.evidence_count, r.current_novelty, cast(r.rank_within_disease as bigint) as rank_within_disease
    from ranked r left join gene_symbols g on r.target_id = g.ensembl_id
    left join disease_names d on r.disease_id = d.disease_id
    where r.rank_within_disease <= 20
)
"""

#: DuckDB statements of the lookups, for cross-engine tests.
TOP_TARGETS_SQL = MART_CTE_SQL + """
select rank_within_disease as rank, gene_symbol, target_id,
       round(association_score * 10000) / 10000 as association_score, evidence_count
from mart where disease_id = 'EFO_9000000' order by rank_within_disease, target_id limit 10
"""
TARGET_SCORES_SQL = MART_CTE_SQL + """
select rank_within_disease as rank, gene_symbol, target_id,
       round(association_score * 10000) / 10000 as score, evidence_count
from mart where disease_id = 'EFO_9000000' order by rank_within_disease, target_id limit 20
"""
LIST_DISEASES_SQL = MART_CTE_SQL + """
select disease_id, count(*) as target_count from mart group by disease_id
order by target_count desc, disease_id limit 20
"""
DISEASE_CATALOG_SQL = MART_CTE_SQL + """
select disease_id, any_value(disease_name) as disease_name, count(*) as target_count,
       any_value(disease_name) || ' (' || disease_id || ')' as label
from mart group by disease_id
"""
MART_SPOT_CHECK_SQL = MART_CTE_SQL + """
select disease_id, target_id, gene_symbol, association_score, rank_within_disease
from mart where disease_id = 'EFO_9000000' order by rank_within_disease, target_id limit 5
"""
DISTINCT_IDS_SQL = MART_CTE_SQL + """
select distinct 'target' as kind, target_id as id from mart
union select distinct 'disease', disease_id from mart
"""
RANKING_PREVIEW_SQL = """
with ranked as (
    select diseaseId as disease_id, targetId as target_id, associationScore as association_score,
           evidenceCount as evidence_count,
           cast(rank() over (partition by diseaseId order by associationScore desc) as bigint) as rank_within_disease
    from associations where release = '26.03' and associationScore > 0.1 and evidenceCount > 2
)
select * from ranked where rank_within_disease <= 3
order by disease_id, rank_within_disease, target_id limit 20
"""


def top_targets(spark: SparkSession, data_dir: str, disease_id: str = EXAMPLE_DISEASE, top_n: int = 10) -> DataFrame:
    """Top-N targets of one disease, score rounded to four decimals."""
    return lookups.top_targets(mart_plan(spark, data_dir), disease_id, top_n)


def target_scores(spark: SparkSession, data_dir: str, disease_id: str = EXAMPLE_DISEASE, top_n: int = 20) -> DataFrame:
    """The dashboard's top-N table of one disease (score column named ``score``)."""
    return lookups.target_scores(mart_plan(spark, data_dir), disease_id, top_n)


def list_diseases(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Mart diseases by number of mart rows, largest first."""
    return lookups.list_diseases(mart_plan(spark, data_dir), limit)


def disease_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mart disease with name, row count and display label."""
    return lookups.disease_catalog(mart_plan(spark, data_dir))


def ranking_preview(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE) -> DataFrame:
    """First 20 rows of the ranking restricted to ranks 1 to 3.

    Ranks 1..3 of the full ranking are exactly the rows a top-3 cut keeps, so the cut is planned
    with a map-side per-disease limit instead of ranking every row.
    """
    staged = ranking.stage_associations(read_associations(spark, data_dir, release), keep_release=False)
    top3 = ranking.top_k_per_disease(ranking.filter_evidence(staged), 3)
    return lookups.ranking_preview(top3)


def mart_spot_check(spark: SparkSession, data_dir: str, disease_id: str = EXAMPLE_DISEASE) -> DataFrame:
    """Top five mart rows of one disease, unrounded."""
    return lookups.mart_spot_check(mart_plan(spark, data_dir), disease_id)


def distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct mart target and disease IDs (the name-refresh request list)."""
    return lookups.distinct_ids(top_ranking(spark, data_dir))
