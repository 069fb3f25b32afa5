"""Streaming job that serves recommendation requests."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.published import ModelSelector
from tastegrid.operators import requests as rules
from tastegrid.operators.answers import answer_requests_as_of
from tastegrid.operators.joins import build_key_filter
from tastegrid.operators.users import build_timestamped_history
from tastegrid.sources.filesystem import StoragePath
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.schemas import to_ddl
from tastegrid.sources.tables import read_tables
from tastegrid.sources.workspace import materialize
from tastegrid.streaming.runner import (
    StreamOptions,
    read_deduplicated_stream,
    run_batches,
    get_or_create_history,
)

ANSWER_COLUMNS = {
    "request_id": "bigint",
    "rank": "int",
    "user_id": "bigint",
    "movie_id": "bigint",
    "predicted_rating": "double",
}


def stream_serve_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = StreamOptions(),
    model: ModelSelector = ModelSelector(),
) -> DataFrame:
    """Serve a stream of recommendation requests, excluding movies the user had rated as of the request time.

    Each micro-batch writes its own JSON partition to ``answers`` and ``rejected``; a replayed batch
    overwrites those partitions. The rating history is persisted once, clustered by user. The feed, catalog
    and model are reloaded for every batch, and scans of user data are filtered to the requesting users.
    """
    outputs = Outputs(spark, output_dir)
    seen_movies = get_or_create_history(outputs, data_dir)

    def process_batch(requests: DataFrame, version: int) -> None:
        movies, feed = read_tables(spark, data_dir, "movies", "rating_feed")
        user_filter = build_key_filter(requests, "user_id")
        history = materialize(
            build_timestamped_history(user_filter(seen_movies), user_filter(feed))
        )
        validated = materialize(rules.validate_users_exist_as_of(requests, history))
        loaded_model = model.load(spark, data_dir).for_users(user_filter)
        answers = answer_requests_as_of(
            loaded_model, movies, history, rules.accepted(validated)
        )
        results = {
            "answers": answers.select(*ANSWER_COLUMNS),
            "rejected": rules.rejected(validated),
        }
        outputs.write_all(
            {f"{name}/batch={version}": df for name, df in results.items()},
            outputs.write_json,
        )

    StoragePath(spark, outputs.claim("answers")).make_folder()
    requests = read_deduplicated_stream(
        spark,
        data_dir,
        "requests",
        options,
        rules.matches_kind_or_unknown(rules.RECOMMEND),
    )
    run_batches(rules.validate_parameters(requests), process_batch, outputs, options)
    return outputs.read_json("answers", to_ddl(ANSWER_COLUMNS)).select(*ANSWER_COLUMNS)
