"""K-means clustering of households, for comparison with the rule-based RFM segments."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    collect_set,
    count,
    lit,
    struct,
)

from tillwise.frames.scratch import materialize, materialize_with_aggregates
from tillwise.models.history import log_amount
from tillwise.operators.rfm import SEGMENTS

_MEASURES = ("recency_days", "frequency", "monetary")
_POINTS_PER_TASK = 250_000

Point = Sequence[float]


def household_clusters(rfm: DataFrame, k: int = len(SEGMENTS)) -> DataFrame:
    """Return each household's segment and k-means `cluster`, fitted on log-transformed, standardized RFM measures."""
    rfm, row_count, *moments = materialize_with_aggregates(
        rfm.select(
            "household_key",
            "rfm_segment",
            *(log_amount(name).alias(name) for name in _MEASURES),
        ),
        count("*"),
        *(struct(avg(name), F.stddev(name)) for name in _MEASURES),
    )
    if row_count == 0:
        return rfm.select("household_key", "rfm_segment", lit(0).alias("cluster"))
    points = rfm.withColumn(
        "point",
        array(*(_standardize(name, *stats) for name, stats in zip(_MEASURES, moments))),
    )

    # Seeded k-means initialization depends on partitioning and row order, so derive both from the data alone.
    num_partitions = math.ceil(row_count / _POINTS_PER_TASK)
    partitioned = points.repartition(
        num_partitions, "household_key"
    ).sortWithinPartitions("household_key")
    vectors = materialize(
        partitioned.select(array_to_vector("point").alias("features"))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=1, maxIter=60, tol=0.005, solver="row").fit(vectors)
    centroids = _fill_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
    return points.select(
        "household_key",
        "rfm_segment",
        _nearest_centroid(sorted(centroids)).cluster.alias("cluster"),
    )


def _standardize(column: str, mean: float, stddev: float | None) -> Column:
    # Round off floating-point noise, which varies with summation order.
    stddev = round(stddev or 0.0, 9)
    return (col(column) - round(mean, 9)) / stddev if stddev else lit(0.0)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of a point's squared `distance` to the nearest centroid and that centroid's `cluster` index."""
    candidates = [
        struct(
            sum(
                F.pow(col("point")[axis] - value, 2)
                for axis, value in enumerate(centroid)
            ).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centroid in enumerate(centroids)
    ]
    return array_min(array(*candidates))


def _fill_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed empty clusters with the farthest point until `k` are non-empty or every point is a centroid."""
    while True:
        assigned_ids, (distance, farthest_point) = (
            points.select("point", _nearest_centroid(centroids).alias("nearest"))
            .agg(
                collect_set("nearest.cluster"),
                F.max(struct("nearest.distance", "point")),
            )
            .first()
        )
        centroids = [centroids[cluster_id] for cluster_id in sorted(assigned_ids)]
        if len(centroids) == k or distance == 0:
            return centroids
        centroids.append(farthest_point)
