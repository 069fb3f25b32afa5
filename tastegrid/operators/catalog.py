"""Views of the movie catalog, which may contain duplicate movie ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.movies import genre_bits, genre_names, parse_release_date
from tastegrid.operators.joins import join_lookup

UNKNOWN_TITLE = "Unknown"


def select_movie_titles(movies: DataFrame) -> DataFrame:
    """Select the id and title of every catalog row."""
    return movies.select("movie_id", "title")


def get_distinct_movie_ids(movies: DataFrame) -> DataFrame:
    """Return the distinct ``movie_id`` values in the catalog."""
    return movies.select("movie_id").distinct()


def build_title_lookup(movies: DataFrame) -> DataFrame:
    """Deduplicate to one title per id, taking the maximum so the result is independent of row order."""
    return movies.groupBy("movie_id").agg(F.max("title").alias("title"))


def build_genre_lookup(movies: DataFrame) -> DataFrame:
    """Return one row per id with the union of its genres, as a ``genre_bits`` bitmask and as names in ``genres``."""
    genre_masks = movies.groupBy("movie_id").agg(
        F.bit_or(genre_bits()).alias("genre_bits")
    )
    return genre_masks.withColumn("genres", genre_names(F.col("genre_bits")))


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one row per ``movie_id`` and ``genre``."""
    return build_genre_lookup(movies).select(
        "movie_id", F.explode("genres").alias("genre")
    )


def build_movie_features(movies: DataFrame) -> DataFrame:
    """Return one row per id with ``genre_bits`` and ``release_year``, the year of its earliest valid release date."""
    return movies.groupBy("movie_id").agg(
        F.bit_or(genre_bits()).alias("genre_bits"),
        F.year(F.min(parse_release_date(F.col("release_date")))).alias("release_year"),
    )


def attach_titles(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title``. Ids missing from the catalog get a placeholder; null catalog titles stay null."""
    joined = join_lookup(
        df,
        build_title_lookup(movies).withColumn("_listed", F.lit(True)),
        "movie_id",
        "left",
    )
    title = F.when(F.col("_listed"), F.col("title")).otherwise(UNKNOWN_TITLE)
    return joined.withColumn("title", title).drop("_listed")


def join_ratings_with_titles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join ratings to titles, producing one row per rating and matching catalog row."""
    return ratings.join(select_movie_titles(movies), "movie_id").select(
        "movie_id", "title", "user_id", "rating"
    )
