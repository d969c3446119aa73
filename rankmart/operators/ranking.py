"""The ranking chain: stage -> evidence filter -> rank within disease -> top-k -> labels.

Every step is a lazy DataFrame transform, so the whole chain is one plan: the release filter and
column pruning reach the Parquet scan, and the rank filter sits in the same plan as the window so
that Spark plans a partial per-group limit before the shuffle (a hot disease is trimmed to its top
rows on the map side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmart.operators.ordering import rank_desc

#: Raw (published) column name -> staging column name.
STAGING_COLUMNS = {
    "diseaseId": "disease_id",
    "targetId": "target_id",
    "associationScore": "association_score",
    "evidenceCount": "evidence_count",
    "currentNovelty": "current_novelty",
}

MART_COLUMNS = [
    "disease_id",
    "disease_name",
    "target_id",
    "gene_symbol",
    "association_score",
    "evidence_count",
    "current_novelty",
    "rank_within_disease",
]

MIN_SCORE = 0.1
MIN_EVIDENCE = 2
TOP_K = 20


def stage_associations(raw: DataFrame, keep_release: bool = True) -> DataFrame:
    """Rename the five measures to snake_case; no cast, no filter, no dedup."""
    cols = [F.col(src).alias(dst) for src, dst in STAGING_COLUMNS.items()]
    if keep_release:
        cols.append(F.col("release"))
    return raw.select(*cols)


def filter_evidence(staged: DataFrame, min_score: float = MIN_SCORE, min_evidence: int = MIN_EVIDENCE) -> DataFrame:
    """Keep rows with score > min_score and evidence > min_evidence (strict; NULL drops, NaN passes)."""
    return staged.where((F.col("association_score") > F.lit(min_score)) & (F.col("evidence_count") > F.lit(min_evidence)))


def rank_targets(filtered: DataFrame, out: str = "rank_within_disease") -> DataFrame:
    """Rank every row by score within its disease (ties share, gaps follow), without a cut.

    Uses the skew-safe rank, since a full ranking cannot be trimmed on the map side.
    """
    return rank_desc(filtered, "disease_id", "association_score", out)


def top_k_per_disease(filtered: DataFrame, k: int = TOP_K, out: str = "rank_within_disease") -> DataFrame:
    """Rank within disease and keep rank <= k, ties included (a disease may exceed k rows).

    ``rank()`` over a window with the filter directly above it is planned as a partial
    WindowGroupLimit before the shuffle and a final one after it.
    """
    w = Window.partitionBy("disease_id").orderBy(F.col("association_score").desc())
    ranked = filtered.withColumn(out, F.rank().over(w))
    return ranked.where(F.col(out) <= k).withColumn(out, F.col(out).cast("long"))


def label(df: DataFrame, dictionary: DataFrame, key: str, dict_key: str, dict_name: str, out: str) -> DataFrame:
    """Left-join a name dictionary; a missing, NULL or empty name falls back to the ID itself.

    Keys match exactly as stored. The dictionary must be unique on its key (a duplicate would
    multiply rows; ``check_unique_combination`` guards that).
    """
    names = dictionary.select(F.col(dict_key).alias("_label_key"), F.col(dict_name).alias("_label_name"))
    joined = df.join(names, df[key] == names["_label_key"], "left")
    return joined.withColumn(out, F.coalesce(F.nullif(F.col("_label_name"), F.lit("")), F.col(key))).drop(
        "_label_key", "_label_name"
    )


def label_ranking(top: DataFrame, gene_symbols: DataFrame, disease_names: DataFrame) -> DataFrame:
    """A ranking with the names of both dictionaries, in the mart's columns."""
    labelled = label(top, gene_symbols, "target_id", "ensembl_id", "gene_symbol", "gene_symbol")
    labelled = label(labelled, disease_names, "disease_id", "disease_id", "disease_name", "disease_name")
    return labelled.select(*MART_COLUMNS)


def build_mart(
    raw: DataFrame,
    gene_symbols: DataFrame,
    disease_names: DataFrame,
    k: int = TOP_K,
    min_score: float = MIN_SCORE,
    min_evidence: int = MIN_EVIDENCE,
) -> DataFrame:
    """The labelled top-k mart from raw association rows of one release and two dictionaries."""
    top = top_k_per_disease(filter_evidence(stage_associations(raw, keep_release=False), min_score, min_evidence), k)
    return label_ranking(top, gene_symbols, disease_names)


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace the mart table at ``path`` in full, clustered by disease then rank.

    Range partitioning plus a sort within partitions gives globally ordered part files, so Parquet
    min/max statistics let lookups of one disease skip most files. No partition count is fixed,
    so adaptive execution sizes the files from the data.
    """
    (
        mart.repartitionByRange("disease_id", "rank_within_disease")
        .sortWithinPartitions("disease_id", "rank_within_disease", "target_id")
        .write.mode("overwrite")
        .parquet(path)
    )
