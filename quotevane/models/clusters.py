"""K-means clustering of stocks by their feature profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotevane.functions.numeric import square
from quotevane.runtime import checkpoint, map_concurrently
from quotevane.schemas import FEATURES, STOCK_KEY

# A standard deviation this small relative to the mean is rounding error on a constant feature.
_CONSTANT_THRESHOLD = 1e-12
# Use more initialisation steps than the default so that a few outliers cannot exhaust them.
_KMEANS_INIT_STEPS = 5
_MAX_ITERATIONS = 500


def build_stock_profiles(features: DataFrame) -> DataFrame:
    """Return each stock's feature means, standardised across stocks (0 if missing or constant)."""
    means_df = checkpoint(
        features.groupBy(*STOCK_KEY).agg(*(F.avg(f).alias(f) for f in FEATURES))
    )
    stats = means_df.agg(
        *(F.array(F.avg(f), F.stddev_pop(f)).alias(f) for f in FEATURES)
    ).first()

    def standardise(feature: str) -> Column:
        mean, stddev = stats[feature]
        if mean is None or stddev <= _CONSTANT_THRESHOLD * abs(mean):
            return F.lit(0.0)
        return F.coalesce((F.col(feature) - mean) / stddev, F.lit(0.0))

    return means_df.select(
        *STOCK_KEY, F.array(*map(standardise, FEATURES)).alias("profile")
    )


def cluster_stocks(
    features: DataFrame, n_clusters: int = 5, n_starts: int = 8, seed: int = 42
) -> DataFrame:
    """Return each stock's profile, k-means cluster and distance to the cluster centroid.

    Each cluster is identified by its lowest stock id. K-means only finds a local optimum, so the
    best of ``n_starts`` initialisations is used.
    """
    profiles_df = build_stock_profiles(features)
    if profiles_df.select("profile").distinct().count() <= n_clusters:
        clustered_df = profiles_df.withColumn("cluster", F.col("profile"))
    else:
        seeds = range(seed, seed + n_starts)
        clustered_df = _fit_best_model(profiles_df, n_clusters, seeds).transform(
            profiles_df
        )

    coordinates = [F.col("profile")[index] for index in range(len(FEATURES))]
    centroids_df = clustered_df.groupBy("cluster").agg(
        F.min("stock_id").alias("cluster_id"),
        F.array(*map(F.avg, coordinates)).alias("centre"),
    )
    deltas = (value - F.col("centre")[index] for index, value in enumerate(coordinates))
    # Safe to broadcast: there are at most n_clusters centroids.
    return clustered_df.join(F.broadcast(centroids_df), "cluster").select(
        *STOCK_KEY,
        "profile",
        "cluster_id",
        F.sqrt(sum(map(square, deltas))).alias("distance")
    )


def _fit_best_model(
    profiles_df: DataFrame, n_clusters: int, seeds: range
) -> KMeansModel:
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            featuresCol="profile",
            predictionCol="cluster",
            k=n_clusters,
            initSteps=_KMEANS_INIT_STEPS,
            solver="row",
            tol=1e-9,
            maxIter=_MAX_ITERATIONS,
            seed=seed,
        ).fit(profiles_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return n_non_empty, -model.summary.trainingCost

    return max(map_concurrently(profiles_df.sparkSession, fit, seeds), key=score_model)
