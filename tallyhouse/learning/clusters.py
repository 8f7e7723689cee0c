"""Customer segmentation by clustering on behavioural features rather than by fixed thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop, struct

from tallyhouse.sources.scratch import materialize

BEHAVIOUR_FEATURES = ("recency", "total_orders", "total_sales")

# Training converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 100

# A feature with a smaller standard deviation than this is constant apart from floating-point noise.
_CONSTANT_FEATURE_THRESHOLD = 1e-12


def cluster_customers(
    customers: DataFrame,
    feature_cols: Sequence[str] = BEHAVIOUR_FEATURES,
    num_clusters: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Assign a ``cluster_id`` using k-means, replacing null and negative feature values with 0.

    Features are log-transformed and standardised. Otherwise spend would dominate the other
    features, and a few very large accounts would form their own clusters.
    """
    customers = materialize(
        customers.withColumns({name: greatest(name, lit(0)) for name in feature_cols})
    )
    log_features = [log1p(name) for name in feature_cols]
    stats = customers.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, stats)
        if stddev is not None and stddev > _CONSTANT_FEATURE_THRESHOLD
    ]
    if not scaled_features:
        return customers.withColumn("cluster_id", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        predictionCol="cluster_id",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
