"""Tests for job side outputs and idempotency."""

import json
from pathlib import Path

import pandas as pd
import pytest

from tastegrid import cli
from tastegrid.jobs import JOBS
from tastegrid.plans import (
    ingestion,
    merging,
    merging_sql,
    recommending,
    registry,
    registry_sql,
    serving,
    training,
)
from tastegrid.sources.keyed_table import KeyedTable
from tests.comparing import assert_matches_sql, assert_same_rows, rows_of
from tests.tables import (
    FEED_ONLY_USER,
    FEED_START,
    UNKNOWN_USER,
    build_edge_case_tables,
    write_tables,
)


def read_json_records(directory: Path) -> list[dict]:
    return [
        json.loads(line)
        for file in directory.rglob("part-*.json")
        for line in file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingestion.ingest_rating_files,
        ingestion.leaderboards_from_files,
        ingestion.export_json_records,
        serving.start_service,
        recommending.recommend_all_users,
        merging.merge_rating_feed,
        merging.merge_catalog_delivery,
        merging.refresh_recommendations,
        registry.upsert_model_registry,
    ],
)
def test_rerun_is_idempotent_and_preserves_unrelated_files(
    spark, odd_dir, tmp_path, job
):
    (tmp_path / "notes.txt").write_text("keep me")
    first_result = job(spark, odd_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, odd_dir, str(tmp_path)), first_result)
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (ingestion.ingest_rating_files, "rating_lines"),
        (ingestion.ingest_catalog_file, "movie_lines"),
        (registry.read_model_configs, "model_configs"),
    ],
)
def test_every_line_is_loaded_or_quarantined_with_reason(
    spark, odd_dir, tmp_path, job, table
):
    n_loaded = job(spark, odd_dir, str(tmp_path)).count()
    reasons = pd.read_parquet(tmp_path / "quarantine").reason
    assert n_loaded + len(reasons) == len(build_edge_case_tables()[table])
    assert reasons.notna().all() and reasons.nunique() >= 3


def test_unmanaged_directory_is_not_overwritten(spark, odd_dir, tmp_path):
    user_file = tmp_path / "records" / "notes.txt"
    user_file.parent.mkdir()
    user_file.write_text("keep me")
    with pytest.raises(FileExistsError, match="records"):
        ingestion.export_json_records(spark, odd_dir, str(tmp_path))
    assert user_file.read_text() == "keep me"


def test_ingestion_fails_on_unknown_dataset(spark, tmp_path):
    with pytest.raises(ValueError, match="'extra'"):
        ingestion.ingest_rating_files(
            spark,
            write_tables(tmp_path, {"rating_lines": [(1, "extra", "1\t2\t3\t4")]}),
        )


@pytest.mark.parametrize(
    "job", [serving.serve_user_ratings, serving.serve_recommendations]
)
def test_responses_keep_null_fields_and_unknown_users_are_rejected(
    spark, odd_dir, tmp_path, job
):
    columns = job(spark, odd_dir, str(tmp_path)).columns
    responses = read_json_records(tmp_path / "answers")
    rejected = read_json_records(tmp_path / "rejected")
    assert all(list(record) == columns for record in responses) and any(
        None in record.values() for record in responses
    )
    assert {f"Not Found User {UNKNOWN_USER}", "user_id out of range"} <= {
        request["error"] for request in rejected
    }
    assert len({request["request_id"] for request in rejected}) == len(rejected)


def test_per_user_split_is_written_as_tsv_files(spark, odd_dir, tmp_path):
    rows = training.split_per_user(spark, odd_dir, str(tmp_path)).collect()
    for split in ("base", "test"):
        lines = [
            line
            for file in tmp_path.glob(f"files/ua.{split}/part-*")
            for line in file.read_text().splitlines()
        ]
        fields = [
            ["" if value is None else str(value) for value in row[:4]]
            for row in rows
            if row.split == split
        ]
        assert sorted(lines) == sorted(map("\t".join, fields))


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (merging.merge_rating_feed, "rating_feed", merging_sql.MERGE_RATING_FEED),
        (
            merging.merge_catalog_delivery,
            "movie_lines",
            merging_sql.MERGE_CATALOG_DELIVERY,
        ),
        (
            registry.upsert_model_registry,
            "model_configs",
            registry_sql.UPSERT_MODEL_REGISTRY,
        ),
    ],
    ids=["ratings", "titles", "registry"],
)
@pytest.mark.parametrize(
    "order", [list, reversed], ids=["oldest first", "newest first"]
)
def test_incremental_and_replayed_batches_match_full_load(
    spark, odd_dir, tmp_path, job, table, order, sql
):
    rows = list(order(build_edge_case_tables()[table]))
    for batch_id, batch in enumerate([rows[:1], rows[1:23], rows[20:], rows[:1]]):
        data_dir = write_tables(
            tmp_path / f"delivery-{batch_id}", build_edge_case_tables() | {table: batch}
        )
        result = job(spark, data_dir, str(tmp_path / "output"))
    assert_matches_sql(result, odd_dir, sql)


def test_newer_line_with_unchanged_title_supersedes_older_lines(spark, tmp_path):
    for line_id, title in [(1, "Same"), (3, "Same"), (2, "Stale")]:
        tables = {
            "movies": [],
            "movie_lines": [(line_id, f"7|{title}|||{'|0' * 19}".encode())],
        }
        titles = merging.merge_catalog_delivery(
            spark, write_tables(tmp_path / str(line_id), tables), str(tmp_path)
        )
    assert rows_of(titles) == [(7, "Same", "inserted")]


def test_recommendations_exclude_movies_rated_in_earlier_batches(spark, tmp_path):
    rated_ids = [None]
    for i in range(3):
        tables = build_edge_case_tables() | {
            "rating_feed": [(i, FEED_ONLY_USER, rated_ids[-1], 5, 0, FEED_START)]
        }
        result = merging.refresh_recommendations(
            spark, write_tables(tmp_path / str(i), tables), str(tmp_path)
        )
        recommended_ids = [
            movie
            for _, movie in rows_of(
                result.where(f"user_id = {FEED_ONLY_USER}"), "rank", "movie_id"
            )
        ]
        assert len(recommended_ids) == 10 and not set(recommended_ids) & set(rated_ids)
        rated_ids.append(recommended_ids[0])


def test_any_line_with_byte_order_mark_is_quarantined(spark, tmp_path):
    lines = [
        (
            line_id,
            "rating",
            "\N{BYTE ORDER MARK}" * (line_id != 1) + f"{line_id}\t2\t3\t4",
        )
        for line_id in range(3)
    ]
    loaded = ingestion.ingest_rating_files(
        spark, write_tables(tmp_path, {"rating_lines": lines}), str(tmp_path)
    )
    assert (
        rows_of(loaded, "user_id") == [(1,)]
        and len(pd.read_parquet(tmp_path / "quarantine")) == 2
    )


def test_requests_are_served_from_tables_published_at_startup(spark, odd_dir, tmp_path):
    serving.start_service(spark, odd_dir, f"{tmp_path}/service")
    requests_only_dir = write_tables(
        tmp_path, {"requests": build_edge_case_tables()["requests"]}
    )
    for job in (serving.serve_top_movies, serving.serve_user_ratings):
        assert_same_rows(
            job(spark, requests_only_dir, service_dir=f"{tmp_path}/service"),
            job(spark, odd_dir),
        )


def test_rows_quarantined_by_merge_persist_across_batches(spark, odd_dir, tmp_path):
    tables = build_edge_case_tables()
    for data_dir in (
        odd_dir,
        write_tables(
            tmp_path / "later", tables | {"rating_feed": tables["rating_feed"][:50]}
        ),
    ):
        merging.merge_rating_feed(spark, data_dir, str(tmp_path))
    events = KeyedTable(spark, f"{tmp_path}/incomplete_events", ["event_id"]).read()
    assert events.count() == len(
        {event for event in tables["rating_feed"] if None in event[1:4]}
    )
    assert len(pd.read_parquet(tmp_path / "incomplete_history")) == sum(
        None in row[:3] for row in tables["ratings"]
    )


def test_cli_runs_end_to_end_from_text_files_to_recommendations(spark, tmp_path):
    def run_cli(*args: object) -> None:
        common_args = [
            "--data-dir",
            tmp_path / "data",
            "--result-dir",
            tmp_path,
            "--result-format",
            "json",
        ]
        cli.run(
            spark,
            cli.build_parser().parse_args([str(arg) for arg in (*args, *common_args)]),
        )

    ratings = [
        f"{user}\t{movie}\t{movie}\t0"
        for user in range(1, 9)
        for movie in range(1, 6)
        if user != movie
    ]
    catalog = [f"{movie}|Café {movie}|||{'|0' * 19}" for movie in range(1, 6)]
    for name, lines in {
        "u.data": ratings,
        "ua.base": ratings,
        "ua.test": ratings,
        "u.item": catalog,
    }.items():
        (tmp_path / name).write_text("\n".join(lines), "latin-1")

    run_cli("import_files", "--files-dir", tmp_path)
    assert {"name": "ratings_base", "n_rows": 35, "n_rejected": 0} in read_json_records(
        tmp_path / "result"
    )
    with pytest.raises(FileExistsError):
        run_cli("import_files", "--files-dir", tmp_path)
    run_cli(
        "load_or_train",
        "--model-dir",
        tmp_path / "models",
        "--n-factors",
        2,
        "--iterations",
        1,
    )
    run_cli("recommend_for_user", "--model-dir", tmp_path / "models", "--user-id", 5)
    (recommendation,) = read_json_records(tmp_path / "result")
    assert (
        recommendation["title"] == "Café 5" and recommendation["predicted_rating"] > 3
    )


def test_every_job_has_subcommand_with_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
    options = parser.parse_args("tune_model --data-dir d --factor-counts 2 4".split())
    assert (options.factor_counts, options.model_dir) == ([2, 4], None)
