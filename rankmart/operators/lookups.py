"""Lookups over the mart and the ranking: the assistant's and dashboard's queries.

Each takes the mart (or ranking) DataFrame, so it runs equally on a stored mart table or on the
mart plan itself; in the latter case the disease filter is pushed below the window into the scan.
Limits here are the feature (a top-N report), and every limited sort is made total with
``target_id`` (or ``disease_id``) so the cut is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.functions.scalar import round_half_away


def top_targets(mart: DataFrame, disease_id: str, top_n: int = 10, score_name: str = "association_score") -> DataFrame:
    """Top-N mart rows of one disease: rank, gene_symbol, target_id, score (4 decimals), evidence_count."""
    rows = mart.where(F.col("disease_id") == F.lit(disease_id))
    rows = rows.orderBy("rank_within_disease", "target_id").limit(int(top_n))
    return rows.select(
        F.col("rank_within_disease").cast("long").alias("rank"),
        "gene_symbol",
        "target_id",
        round_half_away("association_score", 4).alias(score_name),
        "evidence_count",
    )


def target_scores(mart: DataFrame, disease_id: str, top_n: int = 10) -> DataFrame:
    """The dashboard's top-N table: ``top_targets`` with the score column named ``score``."""
    return top_targets(mart, disease_id, top_n, score_name="score")


def list_diseases(mart: DataFrame, limit: int = 20) -> DataFrame:
    """Diseases with their number of mart rows, largest first (ties by ID), first ``limit``."""
    counts = mart.groupBy("disease_id").agg(F.count(F.lit(1)).alias("target_count"))
    return counts.orderBy(F.desc("target_count"), F.asc("disease_id")).limit(int(limit))


def disease_catalog(mart: DataFrame) -> DataFrame:
    """Every mart disease with its name, row count and display label 'name (id)'."""
    counts = mart.groupBy("disease_id").agg(
        F.first("disease_name").alias("disease_name"), F.count(F.lit(1)).alias("target_count")
    )
    label = F.concat(F.col("disease_name"), F.lit(" ("), F.col("disease_id"), F.lit(")"))
    return counts.select("disease_id", "disease_name", "target_count", label.alias("label"))


def ranking_preview(ranked: DataFrame, max_rank: int = 3, rows: int = 20) -> DataFrame:
    """First ``rows`` ranking rows with rank <= max_rank, by disease, rank and target."""
    top = ranked.where(F.col("rank_within_disease") <= max_rank)
    top = top.orderBy("disease_id", "rank_within_disease", "target_id").limit(int(rows))
    return top.select("disease_id", "target_id", "association_score", "evidence_count", "rank_within_disease")


def mart_spot_check(mart: DataFrame, disease_id: str, rows: int = 5) -> DataFrame:
    """Top mart rows of one disease with both IDs, symbol, unrounded score and rank."""
    top = mart.where(F.col("disease_id") == F.lit(disease_id)).orderBy("rank_within_disease", "target_id").limit(int(rows))
    return top.select("disease_id", "target_id", "gene_symbol", "association_score", "rank_within_disease")


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows (fewer if the table is smaller)."""
    return df.limit(int(n))


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``total_rows``."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"))


def distinct_ids(mart: DataFrame) -> DataFrame:
    """Distinct IDs of a ranking as (kind, id): kind 'target' or 'disease' -- the name-refresh request list.

    Both IDs of a row are taken in one pass, so the ranking is computed once.
    """
    both = F.array(F.struct(F.lit("target").alias("kind"), F.col("target_id").alias("id")), F.struct(F.lit("disease").alias("kind"), F.col("disease_id").alias("id")))
    return mart.select(F.inline(both)).distinct()
