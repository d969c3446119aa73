"""A release's whole refresh, from landed rows to the published mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankmart.operators import ranking
from rankmart.plans import CURRENT_RELEASE
from rankmart.plans.cleaning import CLEAN_ASSOCIATIONS_SQL, clean_associations
from rankmart.plans.history import log_missing_files, validate_release_files
from rankmart.plans.mart import staging_report
from rankmart.plans.refresh import DECODED_DISEASE_NAMES_SQL, DECODED_GENE_SYMBOLS_SQL, refresh_disease_names, refresh_gene_symbols
from rankmart.session import work_path
from rankmart.sources.sinks import materialize

PUBLISH_RELEASE_SQL = """
with clean as (select * from (""" + CLEAN_ASSOCIATIONS_SQL + """) where reason is null and release = '26.03'),
genes as (""" + DECODED_GENE_SYMBOLS_SQL + """),
diseases as (""" + DECODED_DISEASE_NAMES_SQL + """),
ranked as (
    select *, rank() over (partition by disease_id order by association_score desc) as rank_within_disease
    from clean where association_score > 0.1 and evidence_count > 2
)
select r.disease_id, coalesce(nullif(d.disease_name, ''), r.disease_id) as disease_name, r.target_id,
       coalesce(nullif(g.gene_symbol, ''), r.target_id) as gene_symbol, association_score, evidence_count, current_novelty, rank_within_disease
from ranked r left join genes g on r.target_id = g.ensembl_id left join diseases d on r.disease_id = d.disease_id
where rank_within_disease <= 20
"""


class StagingError(RuntimeError):
    """Clean rows broke a staging test; nothing was published."""


def publish_release(spark: SparkSession, data_dir: str, release: str = CURRENT_RELEASE, output: str | None = None) -> DataFrame:
    """Refresh everything that a release needs and publish its mart as ``target_rankings``.

    Missing and empty files are logged. The release's rows are cleaned, the others quarantined; both name
    dictionaries are decoded from the recorded lookups and written; clean rows are ranked and labelled. The
    new mart takes the place of the old one in one step at the end, so a run that fails, or whose clean
    rows break a staging test (``StagingError``), leaves the published mart as it was. All tables lie
    under ``output``.
    """
    root = output or work_path(spark, "release")
    log_missing_files(validate_release_files(spark, data_dir, release, fail_on_missing=False))
    clean = clean_associations(spark, data_dir, f"{root}/associations", release).where("reason is null")
    broken = [f"{row['check_name']} ({row['failures']})" for row in staging_report(clean).collect() if row["failures"]]
    if broken:
        raise StagingError(f"release {release} fails {', '.join(broken)}")
    genes = refresh_gene_symbols(spark, data_dir, f"{root}/gene_symbols")
    diseases = refresh_disease_names(spark, data_dir, f"{root}/disease_names")
    top = ranking.top_k_per_disease(ranking.filter_evidence(clean))
    return materialize(ranking.label_ranking(top, genes, diseases), "target_rankings", f"{root}/target_rankings", ["disease_id", "rank_within_disease"])
