"""Tests for file sources, keyed tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tastegrid.sources.delimited import format_lines, read_dataset
from tastegrid.sources.keyed_table import MAX_DELTA_PARTS, KeyedTable
from tastegrid.sources.outputs import Outputs
from tastegrid.sources.tables import check_table, read_table
from tastegrid.sources.workspace import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.comparing import assert_same_rows, rows_of

GENRE_FLAGS = "|0" * 19


def test_unknown_dataset_name_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown dataset 'users'"):
        read_dataset(spark, str(tmp_path), "users")


def test_catalog_is_parsed_as_latin_1_without_quoting(spark, tmp_path):
    (tmp_path / "u.item").write_bytes(
        f'1|"Café"|||{GENRE_FLAGS}\r\n2||||{GENRE_FLAGS}\n3|Cut'.encode("latin-1")
    )
    parsed = read_dataset(spark, str(tmp_path), "movies")
    assert rows_of(parsed.accepted) == [(1, '"Café"'), (2, None)]
    assert rows_of(parsed.rejected) == [(b"3|Cut", "2 fields, expected 24")]
    assert len(read_dataset(spark, str(tmp_path), "items").accepted.columns) == 24


def test_header_is_skipped_only_on_request_and_invalid_bytes_are_preserved(
    spark, tmp_path
):
    # The last line is synthetic and deliberately corrupted.
    (tmp_path / "u.data").write_bytes(
        b"user_id\tmovie_id\trating\ttimestamp\n1\t2\t3\t4\n1\t2\t\xff\t4\n"
    )
    assert read_dataset(spark, str(tmp_path), "rating").rejected.count() == 2
    parsed = read_dataset(spark, str(tmp_path), "rating", header=True)
    assert rows_of(parsed.accepted) == [(1, 2, 3, 4)]
    assert rows_of(parsed.rejected) == [(b"1\t2\t\xff\t4", "rating is not a valid int")]


def test_column_types_are_inferred_from_values(spark, tmp_path):
    (tmp_path / "ua.base").write_text("1\t4294967296\t3.5\t\n2\t3\t4\t\n")
    df = read_dataset(spark, str(tmp_path), "base", infer_types=True).accepted
    assert df.dtypes == [
        ("user_id", "int"),
        ("movie_id", "bigint"),
        ("rating", "double"),
        ("rated_at", "string"),
    ]
    assert rows_of(df) == [(1, 2**32, 3.5, None), (2, 3, 4.0, None)]


def test_ratings_round_trip_through_delimited_files(spark, odd_dir, tmp_path):
    ratings = read_table(spark, odd_dir, "ratings")
    files_dir = Outputs(spark, str(tmp_path)).write_dataset(
        "test", format_lines(ratings, "test")
    )
    assert_same_rows(read_dataset(spark, files_dir, "test").accepted, ratings)


def test_schema_validation_reports_wrong_types_and_missing_columns(spark, tmp_path):
    spark.sql("SELECT 1L AS user_id, 'x' AS movie_id, 3 AS rating").write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    with pytest.raises(
        ValueError,
        match="movie_id should be bigint but is string; rated_at .* is missing",
    ):
        check_table(spark, str(tmp_path), "ratings")


def test_upsert_replaces_all_rows_for_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.sql("VALUES (1, 'a'), (1, 'b'), (2, 'c') AS t(key, value)"))
    table.upsert(spark.sql("VALUES (1, 'd'), (3, 'e') AS t(key, value)"))
    assert rows_of(table.read()) == [(1, "d"), (2, "c"), (3, "e")]
    assert rows_of(table.read(version=0)) == [(1, "a"), (1, "b"), (2, "c")]


def test_totals_are_correct_after_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    expected = [0, 0, 0]
    for version in range(1, MAX_DELTA_PARTS + 4):
        increment = spark.sql(
            "SELECT ? AS key, bigint(?) AS total", [version % 3, version]
        )
        table.accumulate(increment, version)
        table.accumulate(increment, version)
        expected[version % 3] += version
    assert rows_of(table.read()) == list(enumerate(expected))
    assert (
        len({Path(file).parent for file in table.read().inputFiles()})
        <= MAX_DELTA_PARTS + 1
    )


@pytest.mark.parametrize(("n_rows", "is_rewritten"), [(3, True), (50_000, False)])
def test_compaction_rewrites_base_only_when_deltas_exceed_its_size(
    spark, tmp_path, n_rows, is_rewritten
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(0, n_rows, 1, 1))
    base_files = set(table.read().inputFiles())
    for key in range(MAX_DELTA_PARTS + 1):
        table.upsert(spark.range(-key - 1, -key, 1, 1))
    assert table.read().count() == n_rows + MAX_DELTA_PARTS + 1
    assert base_files.isdisjoint(table.read().inputFiles()) == is_rewritten


def test_writer_deletes_only_its_own_superseded_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tastegrid.sources.keyed_table.KEPT_VERSIONS", 2)
    KeyedTable(spark, str(tmp_path), ["id"]).replace(spark.range(9))
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for n_rows in (1, 2, 3, 4):
        table.replace(spark.range(n_rows))
    assert [table.read(version).count() for version in (0, 3, 4)] == [9, 3, 4]
    assert len(list(tmp_path.glob("rows-*"))) == 3


def test_failed_upsert_preserves_existing_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.upsert(spark.range(100).filter(F.assert_true(F.col("id") < 90).isNull()))
    assert rows_of(table.read()) == [(0,), (1,), (2,)]


def test_materialize_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def materialize_and_get_path(df):
        return Path(materialize(df).inputFiles()[0].removeprefix("file://"))

    unscoped_file = materialize_and_get_path(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize_and_get_path(spark.range(3))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_SETTING))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
