"""Learned models of the disease x target score matrix with Spark ML.

Alternating least squares factorises observed scores into latent disease and target factors
(Spark's ALS partitions users and items into blocks, so a disease with many targets is spread
over blocks rather than gathered in one task). The factors predict scores of pairs not observed
at training time and serve as compact profiles for clustering diseases.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.operators.ordering import with_row_index


def id_index(ids: DataFrame, id_col: str, out: str) -> DataFrame:
    """Dense integer codes for distinct IDs, assigned by a distributed sort (no driver vocabulary)."""
    distinct = ids.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return with_row_index(distinct, [F.col(id_col).asc()], "_i").select(id_col, F.col("_i").cast("int").alias(out))


def pair_scores(assoc: DataFrame) -> DataFrame:
    """One observed score per (disease_id, target_id): the largest finite score of the pair."""
    s = F.col("associationScore")
    clean = assoc.where(s.isNotNull() & ~F.isnan(s))
    return clean.groupBy(F.col("diseaseId").alias("disease_id"), F.col("targetId").alias("target_id")).agg(F.max(s).alias("score"))


def fit_factors(
    scores: DataFrame,
    rank: int = 10,
    reg: float = 0.05,
    max_iter: int = 10,
    seed: int = 7,
    rating: str = "score",
    nonnegative: bool = True,
) -> tuple[ALSModel, DataFrame, DataFrame]:
    """Fit ALS on (disease_id, target_id, rating); return the model and both ID codebooks."""
    diseases = id_index(scores, "disease_id", "d")
    targets = id_index(scores, "target_id", "t")
    coded = scores.join(diseases, "disease_id").join(targets, "target_id")
    als = ALS(
        rank=rank,
        regParam=reg,
        maxIter=max_iter,
        userCol="d",
        itemCol="t",
        ratingCol=rating,
        nonnegative=nonnegative,
        coldStartStrategy="nan",
        seed=seed,
        checkpointInterval=5,
    )
    return als.fit(coded), diseases, targets


def predict_unobserved(scores: DataFrame, rank: int = 8, reg: float = 0.003, max_iter: int = 12) -> DataFrame:
    """Predicted scores, from 0 to 1, of all diseases and targets that occur in ``scores`` but not together.

    ``scores`` has one row ``(disease_id, target_id, score)`` per pair. The factors are fitted to the deviations
    from the mean. Each target lists the diseases that it lacks, so only missing pairs are made.
    """
    mean = scores.agg(F.avg("score")).first()[0] or 0.0
    model, diseases, targets = fit_factors(
        scores.withColumn("score", F.col("score") - mean), rank=rank, reg=reg, max_iter=max_iter, nonnegative=False
    )
    coded = scores.join(diseases, "disease_id").join(targets, "target_id")
    every = F.sequence(F.lit(0), F.lit(diseases.count() - 1))
    missing = coded.groupBy("t", "target_id").agg(F.array_except(every, F.collect_set("d")).alias("missing"))
    of_target = missing.join(model.itemFactors.select(F.col("id").alias("t"), F.col("features").alias("y")), "t")
    of_disease = diseases.join(model.userFactors.select(F.col("id").alias("d"), F.col("features").alias("x")), "d")
    pairs = of_target.select("target_id", "y", F.explode("missing").alias("d")).join(of_disease, "d")
    score = sum((F.col("x")[i].cast("double") * F.col("y")[i] for i in range(rank)), F.lit(mean))
    return pairs.select("disease_id", "target_id", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("predicted_score"))


def cluster_profiles(model: ALSModel, diseases: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """KMeans clusters of diseases by their latent factor profiles: (disease_id, cluster)."""
    factors = model.userFactors.select(F.col("id").alias("d"), array_to_vector("features").alias("features"))
    fitted = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(factors)
    return fitted.transform(factors).join(diseases, "d").select("disease_id", F.col("cluster").cast("int").alias("cluster"))
