"""Getting landed releases ready for use: clean their rows and reconcile their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators import cleaning
from rankmart.session import work_path
from rankmart.sources.sinks import materialize_split
from rankmart.sources.tables import read_associations, read_table

CLEAN_ASSOCIATIONS_SQL = """
with merged as (
    select diseaseId as disease_id, targetId as target_id, release, associationScore as association_score,
           evidenceCount as evidence_count, currentNovelty as current_novelty, count(*) as copies
    from associations group by all
), faults as (
    select *, case when association_score is null then 'null_score'
                   when isnan(association_score) or association_score < 0 or association_score > 1 then 'invalid_score' end as fault
    from merged
)
select * exclude (fault), coalesce(fault, case when count(*) filter (where fault is null) over (partition by disease_id, target_id, release) > 1
                                               then 'conflicting_pair' end) as reason
from faults
"""
RECONCILE_LANDED_FILES_SQL = """
with listed as (
    select path, release, case when bool_or(size_bytes > 0) then 'ok' when count(size_bytes) > 0 then 'empty' else 'missing' end as state
    from release_files group by 1, 2
), landed as (
    select sourceFile as path, release, count(*) as n, min(landedAt) as first_at, max(landedAt) as last_at from associations group by 1, 2
)
select coalesce(l.path, a.path) as path, coalesce(l.release, a.release) as release, coalesce(state, 'unlisted') as state,
       coalesce(n, 0) as rows_landed, first_at as first_landed_at, last_at as last_landed_at,
       case when state is null then false when state = 'ok' then n is not null else n is null end as consistent
from listed l full join landed a on l.path = a.path and l.release = a.release
"""


def clean_associations(spark: SparkSession, data_dir: str, output: str | None = None, release: str | None = None) -> DataFrame:
    """Clean the association rows of all releases, or of one, and publish two tables, written in one pass.

    ``clean_associations`` holds the rows fit for ranking, ``quarantined_associations`` the others with
    their reason; both switch to the new build together (see ``sources.sinks``). Returns all rows.
    """
    rows = cleaning.clean_associations(read_associations(spark, data_dir, release))
    rows = rows.withColumn("state", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    names = {"clean": "clean_associations", "quarantined": "quarantined_associations"}
    tables = materialize_split(rows, "state", names, output or work_path(spark, "clean_associations"))
    return tables["clean_associations"].unionByName(tables["quarantined_associations"])


def reconcile_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the landing manifest with the rows that landed, file by file."""
    return cleaning.reconcile_files(read_table(spark, data_dir, "release_files"), read_associations(spark, data_dir))
