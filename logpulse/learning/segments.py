"""Unsupervised client segmentation using k-means on four features per IP address."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from logpulse.functions.requests import is_error
from logpulse.workspace import materialize

FEATURES = ("log_requests", "log_devices", "error_share", "post_share")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def client_features(requests: DataFrame) -> DataFrame:
    """Compute the `FEATURES` columns, with one row per `ip`."""
    total = count("*")
    return requests.groupBy("ip").agg(
        log(total).alias("log_requests"),
        log(count_distinct("device_id")).alias("log_devices"),
        (count_if(is_error()) / total).alias("error_share"),
        (count_if(col("method") == "POST") / total).alias("post_share"),
    )


def behaviour_segments(
    requests: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Return `client_features` with a zero-based `segment` per IP. Identical features get the same segment."""
    clients = materialize(client_features(requests))
    stats = clients.agg(
        count_distinct(*FEATURES).alias("kinds"),
        *[struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES],
    ).first()
    if stats.kinds < 2:
        return clients.withColumn("segment", lit(0))
    feature_vector = array_to_vector(
        array(*[_standardise(name, *stats[name]) for name in FEATURES])
    )
    # Fitting fails if initialisation finds fewer than k centroids, and on small inputs each step may find only one.
    model = KMeans(
        k=min(num_segments, stats.kinds),
        initSteps=num_segments,
        weightCol="count",
        predictionCol="segment",
        tol=0.02,
        seed=seed,
    ).fit(clients.groupBy(*FEATURES).count().withColumn("features", feature_vector))
    return model.transform(clients.withColumn("features", feature_vector)).drop(
        "features"
    )


def _standardise(name: str, mean: float, stddev: float) -> Column:
    return (col(name) - mean) / stddev if stddev >= _MIN_STDDEV else lit(0.0)
