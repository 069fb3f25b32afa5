"""Tests for column expressions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.functions.fields import FIELD_TYPES, narrowest_type, parse_field
from tastegrid.functions.movies import parse_release_date, title_key
from tastegrid.functions.ratings import clip_rating
from tastegrid.functions.times import iso_timestamp, parse_iso_timestamp
from tastegrid.functions.vectors import dot_product
from tastegrid.models.registry import resolve_model_name
from tests.settings import NON_UTC_SETTINGS


def evaluate_column_function(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_clip_rating_clamps_scores_and_returns_null_for_nan_or_null(spark):
    scores = [0.5, 1.0, 3.25, 5.5, float("inf"), float("nan"), None]
    assert evaluate_column_function(spark, clip_rating, scores, "double") == [
        1.0,
        1.0,
        3.25,
        5.0,
        5.0,
        None,
        None,
    ]


def test_integer_parsing_is_strict(spark):
    cases = {
        "007": 7,
        "+3": 3,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 1": None,
        "1\n": None,
        "1.0": None,
    }
    assert evaluate_column_function(
        spark, lambda text: parse_field(text, "int"), cases
    ) == list(cases.values())


def test_narrowest_type(spark):
    cases = {
        "1": "int",
        "4294967296": "bigint",
        "9" * 30: "double",
        "-1.5": "double",
        "1.": "string",
        "1e3": "string",
    }
    assert [
        FIELD_TYPES[type_index]
        for type_index in evaluate_column_function(spark, narrowest_type, cases)
    ] == list(cases.values())


def test_parse_release_date_returns_null_for_invalid_dates(spark):
    cases = {
        "4-Feb-1971": date(1971, 2, 4),
        "29-FEB-2000": date(2000, 2, 29),
        "29-Feb-1900": None,
        "1971": None,
    }
    assert evaluate_column_function(spark, parse_release_date, cases) == list(
        cases.values()
    )


def test_title_key_normalises_only_case_and_spaces(spark):
    assert evaluate_column_function(
        spark, title_key, ['  "ÉLAN"   (1999) ', "a\tb"]
    ) == ['"élan" (1999)', "a\tb"]


def test_iso_timestamps_round_trip_in_non_utc_session(session_with):
    cases = {
        "2024-03-10T02:30:00": "2024-03-10T02:30:00",
        "1969-12-31T23:59:59.5": "1969-12-31T23:59:59.500000",
        "2024-01-01T00:00:00.000000": "2024-01-01T00:00:00",
        "2024-01-01T00:00:60": None,
        "2024-01-01": None,
    }
    actual = evaluate_column_function(
        session_with(NON_UTC_SETTINGS),
        lambda text: iso_timestamp(parse_iso_timestamp(text)),
        cases,
    )
    assert actual == list(cases.values())


def test_default_model_name_uses_creation_timestamp(spark):
    created_at = parse_iso_timestamp(F.lit("2024-06-01T12:00:59.9"))
    names = evaluate_column_function(
        spark, lambda name: resolve_model_name(name, created_at), ["", None, "mine"]
    )
    assert names == ["SVD_Model_20240601_120059", "SVD_Model_20240601_120059", "mine"]


@pytest.mark.parametrize("length", [0, 1, 16, 17, 100, 300])
def test_dot_product_matches_numpy(spark, length):
    left, right = np.random.default_rng(length).normal(size=(2, length))
    df = spark.createDataFrame(
        [(left.tolist(), right.tolist())], "a array<double>, b array<double>"
    )
    assert df.select(dot_product("a", "b", length)).collect()[0][0] == pytest.approx(
        left @ right
    )
