"""Schemas of the service's input tables."""

# Genre flags, in the column order of the catalog file.
GENRES = (
    "unknown",
    "action",
    "adventure",
    "animation",
    "childrens",
    "comedy",
    "crime",
    "documentary",
    "drama",
    "fantasy",
    "film_noir",
    "horror",
    "musical",
    "mystery",
    "romance",
    "sci_fi",
    "thriller",
    "war",
    "western",
)

SIDES = ("user", "movie")

ColumnTypes = dict[str, str]

RATING_COLUMNS: ColumnTypes = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "int",
    "rated_at": "bigint",
}

MOVIE_COLUMNS: ColumnTypes = {
    "movie_id": "bigint",
    "title": "string",
    "release_date": "string",
    "video_release_date": "string",
    "info_url": "string",
    **{f"genre_{genre}": "int" for genre in GENRES},
}

TABLE_SCHEMAS: dict[str, ColumnTypes] = {
    "ratings": RATING_COLUMNS,
    "ratings_base": RATING_COLUMNS,
    "ratings_test": RATING_COLUMNS,
    "movies": MOVIE_COLUMNS,
    "rating_lines": {"line_id": "bigint", "dataset": "string", "raw_line": "string"},
    "movie_lines": {"line_id": "bigint", "raw_line": "binary"},
    "rating_feed": {"event_id": "bigint", **RATING_COLUMNS, "arrived_at": "timestamp"},
    "requests": {
        "request_id": "bigint",
        "kind": "string",
        "user_id": "bigint",
        "n": "int",
        "received_at": "timestamp",
    },
    "stored_models": {
        "model_name": "string",
        "model_dir": "string",
        "global_mean": "double",
    },
    "user_factors": {
        "model_name": "string",
        "user_id": "bigint",
        "bias": "double",
        "factors": "array<double>",
    },
    "movie_factors": {
        "model_name": "string",
        "movie_id": "bigint",
        "bias": "double",
        "factors": "array<double>",
    },
    "model_configs": {"save_id": "bigint", "config_json": "string"},
}


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
