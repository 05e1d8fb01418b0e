"""Segmentation: k-means on standardised features, silhouettes and cluster profiles.

The silhouette uses squared Euclidean distance and its closed form: the mean squared distance
from x to the members of cluster C is |x|^2 + mean_C(|y|^2) - 2 x . mean_C(y), scaled by
n_C / (n_C - 1) for x's own cluster.  Only per-cluster sums are aggregated (k rows), then every
point is scored with column expressions, so no pair of points is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 42,
               max_iter: int = 1000):
    """Fit k-means (k-means|| initialisation) until the centres stop moving.

    Running to convergence makes every centre the mean of its members, so each point ends at
    least as close to its own cluster's mean as to any other.  A fit that still moves after
    ``max_iter`` rounds lacks that property and is an error, not a result.
    """
    vec = VectorAssembler(inputCols=list(features), outputCol="_kmeans_features").transform(df)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_kmeans_features",
                   predictionCol="_kmeans_raw").fit(vec)
    if model.summary.numIter >= max_iter:
        raise RuntimeError(f"k-means with k = {k} did not converge in {max_iter} rounds")
    return model


def ordered_centres(model, order_by: int = 0) -> list[tuple[int, list[float]]]:
    """The model's own number and the centre of each cluster, by ascending coordinate ``order_by``."""
    centres = [[float(x) for x in c] for c in model.clusterCenters()]
    return sorted(enumerate(centres), key=lambda c: (c[1][order_by], c[0]))


def assign_clusters(df: DataFrame, features: Sequence[str], model, order_by: int = 0,
                    column: str = "cluster") -> DataFrame:
    """Label rows with their nearest centre, clusters renumbered by ascending centre coordinate
    ``order_by`` (the first feature by default)."""
    relabel = F.create_map(*[x for new, (old, _) in enumerate(ordered_centres(model, order_by))
                             for x in (F.lit(old), F.lit(new))])
    vec = VectorAssembler(inputCols=list(features), outputCol="_kmeans_features").transform(df)
    return (model.transform(vec)
            .withColumn(column, relabel[F.col("_kmeans_raw")].cast("int"))
            .drop("_kmeans_features", "_kmeans_raw"))


def silhouette(df: DataFrame, features: Sequence[str], cluster: str) -> DataFrame:
    """Mean silhouette (squared Euclidean) of the labelling in ``cluster``.

    One row: silhouette, n_clusters, n.  A member alone in its cluster scores 0; with fewer than
    two clusters the silhouette is NULL.
    """
    pts = df.select(F.col(cluster).alias("_c"), *[F.col(f).cast("double").alias(f"_x{i}")
                                                  for i, f in enumerate(features)])
    norm2 = sum((F.col(f"_x{i}") * F.col(f"_x{i}") for i in range(len(features))), F.lit(0.0))
    stats = (pts.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), F.avg(norm2).alias("q"),
                                   *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(len(features))])
             .collect())
    n_total = sum(r["n"] for r in stats)
    spark = df.sparkSession
    if len(stats) < 2:
        return spark.createDataFrame([(None, len(stats), n_total)], "silhouette double, n_clusters int, n bigint")

    def mean_sq(r) -> Column:
        dot = sum((F.col(f"_x{i}") * F.lit(r[f"m{i}"]) for i in range(len(features))), F.lit(0.0))
        return norm2 + F.lit(r["q"]) - 2.0 * dot

    # Each step is a projection of its own, so a distance is computed once for a row, however often it is used.
    own, others = F.when(F.lit(False), F.lit(0.0)), []
    for i, r in enumerate(stats):
        is_own, distance = F.col("_c").eqNullSafe(F.lit(r["_c"])), F.col(f"_d{i}")
        own = own.when(is_own, distance * F.lit(r["n"] / (r["n"] - 1)) if r["n"] > 1 else F.lit(None).cast("double"))
        others.append(F.when(~is_own, distance))
    distances = pts.select("_c", *[mean_sq(r).alias(f"_d{i}") for i, r in enumerate(stats)])
    compared = distances.select(own.alias("_own"), F.least(*others).alias("_nearest"))
    a, b = F.col("_own"), F.col("_nearest")
    s = F.when(a.isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0)))
    return compared.agg(F.avg(s).alias("silhouette")).select(
        "silhouette", F.lit(len(stats)).cast("int").alias("n_clusters"), F.lit(n_total).cast("bigint").alias("n"))


def sweep_k(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 42,
            order_by: int = 0) -> tuple[DataFrame, dict]:
    """Fit k-means for every k; returns (k, silhouette) rows and the fitted models by k.

    The caller should pass cached or written input: each fit iterates over it.
    """
    rows, models = [], {}
    for k in ks:
        model = fit_kmeans(df, features, k, seed)
        models[k] = model
        labelled = assign_clusters(df, features, model, order_by)
        score = silhouette(labelled, features, "cluster").first()["silhouette"]
        rows.append((int(k), score))
    return df.sparkSession.createDataFrame(rows, "k int, silhouette double"), models


def cluster_profile(df: DataFrame, features: Sequence[str], cluster: str = "cluster") -> DataFrame:
    """Per cluster: size and mean of each feature in original units, in cluster order."""
    return (df.groupBy(cluster)
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f"avg_{f}") for f in features])
            .orderBy(cluster))
