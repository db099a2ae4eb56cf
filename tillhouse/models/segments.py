"""Customer segmentation based on purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log1p, stddev_pop

SEGMENTS = 5
SEED = 7
MAX_ITERATIONS = 50

# Convergence tolerance in standard deviations: stop once no centroid moves farther than this.
TOLERANCE = 0.01

_FEATURE_COLUMNS = ("recency_days", "orders", "net_revenue")


def cluster_buyers(buyers: DataFrame, num_segments: int = SEGMENTS) -> DataFrame:
    """Assign each buyer a ``cluster`` using k-means on recency, order count and revenue.

    Features are log-transformed and standardised, so that neither a few very large accounts nor
    the currency unit dominates the distances.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in _FEATURE_COLUMNS
    ]
    means, stddevs, variance_mask = buyers.agg(
        array(*map(avg, log_features)),
        array(*map(stddev_pop, log_features)),
        array(*(F.min(feature) < F.max(feature) for feature in log_features)),
    ).first()
    if not any(variance_mask):
        return buyers.withColumn("cluster", lit(0))

    scaled_features = [
        (feature - mean) / stddev
        for feature, mean, stddev, has_variance in zip(
            log_features, means, stddevs, variance_mask, strict=True
        )
        if has_variance
    ]
    buyer_features = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="cluster",
    )
    return kmeans.fit(buyer_features).transform(buyer_features).drop("features")
