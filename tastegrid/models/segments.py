"""Cluster users into segments by their latent factors."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import squared_distance
from tastegrid.models.factor_model import vector_length
from tastegrid.operators.partitioning import repartition_evenly
from tastegrid.sources.workspace import truncate_lineage, materialize

MAX_ITERATIONS = 15


@dataclass(frozen=True)
class Segmentation:
    """``members`` has ``user_id, segment, squared_distance`` and ``centres`` has ``segment, n_users, centre``."""

    members: DataFrame
    centres: DataFrame


def segment_users(users: DataFrame, n_segments: int, seed: int) -> Segmentation:
    """Cluster ``user_id, factors`` rows with k-means. Each centroid is the exact mean of its members."""
    n_factors = vector_length(users)
    points = truncate_lineage(repartition_evenly(users, "user_id")).withColumn(
        "features", array_to_vector(F.col("factors"))
    )
    if n_factors:
        k_means = KMeans(
            k=n_segments, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="segment"
        )
        assigned = k_means.fit(points).transform(points)
    else:
        assigned = points.withColumn("segment", F.lit(0))

    centroid = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = materialize(
        assigned.groupBy("segment").agg(
            F.count("*").alias("n_users"), centroid.alias("centre")
        )
    )
    distance = squared_distance("factors", "centre", n_factors).alias(
        "squared_distance"
    )
    return Segmentation(
        assigned.join(F.broadcast(centroids), "segment").select(
            "user_id", "segment", distance
        ),
        centroids,
    )
