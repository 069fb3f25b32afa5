"""Cold-start prediction of a movie's mean rating using only catalog features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.hashing import explode_bucket_ids
from tastegrid.functions.ratings import RATING_MIDPOINT, average_rating, clip_rating
from tastegrid.functions.vectors import dot_product
from tastegrid.kernels.least_squares import Penalty
from tastegrid.models.ridge import ridge_by_key
from tastegrid.operators.catalog import build_movie_features
from tastegrid.operators.leaderboards import compute_movie_totals
from tastegrid.sources.schemas import GENRES
from tastegrid.sources.workspace import materialize

PENALTY = Penalty(bias=0.01, factors=1.0)

# A movie's sample weight is 0.5 at this many ratings and approaches 1 as the count grows.
RATINGS_FOR_HALF_WEIGHT = 5

YEAR_CENTRE = 1995
YEAR_SCALE = 25
MAX_SCALED_YEAR = 4


def predict_from_catalog(
    movies: DataFrame, ratings: DataFrame, n_folds: int
) -> DataFrame:
    """Compute ``predicted_average`` for each catalog movie using ridge regression on genres and release year.

    Predictions are out-of-fold: movies are assigned to folds by id, and each fold is scored by a model fitted
    on the others. A movie's own ratings therefore never leak into its prediction, just as for a new release.
    """
    features = _catalog_features()
    movie_features = materialize(
        build_movie_features(movies)
        .join(compute_movie_totals(ratings), "movie_id", "left")
        .select(
            "movie_id",
            F.pmod("movie_id", F.lit(n_folds)).cast("int").alias("fold"),
            F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
            average_rating(),
            F.array(*features).alias("features"),
        )
    )
    observations = movie_features.filter("n_ratings > 0").withColumns(
        {
            "id": explode_bucket_ids(n_folds),
            "target": F.col("average_rating") - RATING_MIDPOINT,
            "weight": F.col("n_ratings")
            / (F.col("n_ratings") + RATINGS_FOR_HALF_WEIGHT),
        }
    )
    fold_models = ridge_by_key(
        observations.filter("id <> fold"), len(features), PENALTY
    )
    offset = F.coalesce(
        F.col("bias") + dot_product("features", "factors", len(features)), F.lit(0.0)
    )
    return movie_features.join(
        F.broadcast(fold_models), F.col("fold") == F.col("id"), "left"
    ).select(
        "movie_id",
        "fold",
        "n_ratings",
        "average_rating",
        clip_rating(offset + RATING_MIDPOINT).alias("predicted_average"),
    )


def _catalog_features() -> list[Column]:
    scaled_year = (
        f"(coalesce(release_year, {YEAR_CENTRE}) - {YEAR_CENTRE}) / {YEAR_SCALE}"
    )
    feature_exprs = [f"getbit(genre_bits, {bit})" for bit in range(len(GENRES))]
    feature_exprs += [
        "isnull(release_year)",
        f"greatest(-{MAX_SCALED_YEAR}, least({MAX_SCALED_YEAR}, {scaled_year}))",
    ]
    return [F.expr(f"double({expr})") for expr in feature_exprs]
