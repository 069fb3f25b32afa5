"""Movie and user similarity jobs."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.ratings import is_complete
from tastegrid.models.published import ModelSelector
from tastegrid.models.segments import segment_users
from tastegrid.operators.catalog import get_distinct_movie_ids
from tastegrid.operators.neighbourhood import Neighbourhood
from tastegrid.operators.users import get_distinct_rated_pairs
from tastegrid.operators.vector_similarity import (
    find_nearest_neighbours,
    find_approx_nearest_neighbours,
)
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import read_table, read_tables


def similar_movies_by_factors(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
) -> DataFrame:
    """Find each catalog movie's nearest neighbours in the model's factor space."""
    catalog_ids = get_distinct_movie_ids(read_table(spark, data_dir, "movies"))
    vectors = model.vectors(spark, data_dir, "movie").join(
        catalog_ids, "movie_id", "left_semi"
    )
    return find_nearest_neighbours(
        vectors.withColumnRenamed("movie_id", "id"), n
    ).withColumnRenamed("id", "movie_id")


def similar_movies_by_ratings(
    spark: SparkSession, data_dir: str, n: int = 10, min_common: int = 3
) -> DataFrame:
    """Find each movie's nearest neighbours by cosine similarity of user ratings."""
    neighbours = Neighbourhood(
        read_table(spark, data_dir, "ratings"), min_common
    ).most_similar(n)
    return neighbours.select("movie_id", "rank", "similar_id", "n_common", "similarity")


def predict_by_neighbours(
    spark: SparkSession, data_dir: str, max_neighbours: int = 40, min_common: int = 3
) -> DataFrame:
    """Predict the test set with item-based k-NN on the base ratings, for comparison with the factor model."""
    base, test = read_tables(spark, data_dir, "ratings_base", "ratings_test")
    return Neighbourhood(base, min_common).predict(
        get_distinct_rated_pairs(test.filter(is_complete())), max_neighbours
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    model: ModelSelector = ModelSelector(),
    n: int = 10,
    n_probes: int = 4,
) -> DataFrame:
    """Find each user's approximate nearest neighbours in factor space, avoiding an all-pairs comparison."""
    vectors = model.vectors(spark, data_dir, "user").withColumnRenamed("user_id", "id")
    return find_approx_nearest_neighbours(vectors, n, n_probes).withColumnRenamed(
        "id", "user_id"
    )


def cluster_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: ModelSelector = ModelSelector(),
    n_segments: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Cluster users into segments by their factors. Writes each segment's centroid and size to ``segments``."""
    segmentation = segment_users(
        model.vectors(spark, data_dir, "user"), n_segments, seed
    )
    Outputs(spark, output_dir).write_table("segments", segmentation.centres)
    return segmentation.members
