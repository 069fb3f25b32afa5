"""Tests for license scanning against known examples, SQL and a brute-force matcher. All notices are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tastegrid.llm.license_rules import RULES, LicenseRule
from tastegrid.llm.licenses import scan_licenses
from tastegrid.llm.licenses_sql import BASE_PHRASE_COUNTS_SQL
from tastegrid.llm.queries import license_scan
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    get_physical_plan,
    generate_text,
    table,
    add_conflicting_columns,
    tokenize_words,
)

CASES = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License,"
    " or (at your option) any later version.": ["gpl-2.0-or-later"],
    "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3.0-or-later"],
    "This is not licensed under the GPL. Released under the MIT License.": ["mit"],
    "Copyright (c) 2031 Nobody. All rights reserved.": ["copyright", "reserved"],
    "see https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Tous droits réservés": ["reserved"],
    "small rights reserved, and the permit license of cc bye": [],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "?!",
    "cc",
    "cc cc by by",
    "ÇC by écc by",
    "All\n\nRIGHTS_reserved " * 3000,
    generate_text(1, 30_000),
]


def detect_licenses_brute_force(text: str) -> list[tuple]:
    words, best_matches = tokenize_words(text), []
    patterns = [re.compile(f"(?:{rule.pattern})(?= )") for rule in RULES]
    for start in range(len(words)):
        suffix = " ".join(words[start:]) + " "
        matches = [
            (rule, regex_match[0])
            for rule, pattern in zip(RULES, patterns)
            if (regex_match := pattern.match(suffix))
        ]
        if matches:
            rule, matched_text = max(
                matches, key=lambda match: (match[0].priority, len(match[1]))
            )
            best_matches.append(
                (rule, set(range(start, start + len(matched_text.split()))))
            )
    return [
        (rule.label, rule.confidence, min(span), max(span) + 1)
        for rule, span in best_matches
        if rule.label
        and not any(
            other.priority > rule.priority and span & other_span
            for other, other_span in best_matches
        )
        and not any(
            other.priority == rule.priority and span < other_span
            for other, other_span in best_matches
        )
    ]


def run_license_scan(spark, texts, rules=RULES):
    return dict(
        table(spark, enumerate(texts))
        .select("text", scan_licenses("text", rules))
        .collect()
    )


def test_detects_licenses_in_known_examples(spark):
    results = run_license_scan(spark, [*CASES, None])
    assert {
        text: [detection.label for detection in results[text].detections]
        for text in CASES
    } == CASES
    assert tuple(results[None]) == (0, 0, None, None, [], [], 0.0, [])
    assert results["Licensed under CC BY-NC-SA 4.0."][:7] == (
        8,
        1,
        2,
        2,
        ["cc-by"],
        ["cc-by", "cc-by-nc-sa"],
        0.6,
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    phrases = [
        " ".join(re.findall("[a-z0-9]+", rule.pattern.replace("[cs]", "s")))
        for rule in RULES
    ]
    texts = [
        " ".join(random.Random(seed).choices([*phrases, *CASES], k=12))
        for seed in range(60)
    ]
    for text, result in run_license_scan(spark, texts).items():
        assert list(map(tuple, result.detections)) == detect_licenses_brute_force(text)


def test_scan_matches_brute_force_with_mixed_case_and_separators(spark):
    separators = [
        " ",
        "  ",
        "!",
        " !",
        "\n",
        "_",
        "\x00",
        ", ",
        "-\x7f",
        " ",
        "\U0001f600 ",
    ]
    # Case folding is ASCII-only: the Kelvin sign, dotted I and accented E are not lowercased.
    notices = [
        *CASES,
        "worK is in the public domain",
        "MİT license",
        "Creative Commons PATERNITÉ",
        "© 2031",
    ]
    texts = ["", " ", "!", "!gpl", "GPL", "no mit all new"]
    for rng in map(random.Random, range(60)):
        words = " ".join(rng.choices(notices, k=5)).split()
        texts.append(
            "".join(
                rng.choice([word, word.upper()]) + rng.choice(separators)
                for word in words
            )
        )
    for text, result in run_license_scan(spark, texts).items():
        assert result.n_words == len(tokenize_words(text))
        assert list(map(tuple, result.detections)) == detect_licenses_brute_force(text)


def test_patterns_match_independently_against_lowercase_text(spark):
    patterns = {
        "plain": "a (b)",
        "repeat": r"c (d|e) \1",
        "capital": "f (?!G)g",
        "first": "h (?<! h )i",
    }
    rules = [LicenseRule(label, pattern, 1, 0.5) for label, pattern in patterns.items()]
    assert run_license_scan(spark, ["a b c e E f G h i"], rules).popitem()[
        1
    ].labels == sorted(patterns)
    assert run_license_scan(spark, ["x CC BY"], []).popitem()[1][:5] == (
        3,
        1,
        1,
        1,
        ["cc-by"],
    )


def test_plan_does_not_lowercase_or_tokenize_full_text(spark, small_dir):
    plan = get_physical_plan(license_scan(spark, small_dir))
    assert not re.search(r"(translate|regexp_extract_all|split)\(coalesce\(text", plan)
    assert plan.count("coalesce(text") == 1


def test_priority_overrides_match_length_and_rule_order_breaks_ties(spark):
    rules = [
        LicenseRule("long", "a b c", 1, 0.1),
        LicenseRule("first", "c d", 2, 0.2),
        LicenseRule("second", "c d", 2, 0.3),
    ]
    results = run_license_scan(spark, ["a b c d", "a b c"], rules)
    assert {text: result.labels for text, result in results.items()} == {
        "a b c d": ["first"],
        "a b c": ["long"],
    }
    with pytest.raises(ValueError, match="must begin with a word"):
        scan_licenses(F.lit(""), [LicenseRule("x", "(gnu )?gpl", 1, 1.0)])


@pytest.mark.parametrize(
    "texts",
    [None, [*CASES, *EDGE_CASE_TEXTS, "cc by", "cc by"], []],
    ids=["sample", "odd", "empty"],
)
def test_base_phrase_counts_match_sql_without_python_udf_or_shuffle(
    spark, small_dir, tmp_path, texts
):
    data_dir = small_dir if texts is None else str(tmp_path)
    if texts is not None:
        docs = add_conflicting_columns(
            table(spark, zip([None, *range(99)], texts)), "labels", "score"
        )
        docs.write.parquet(f"{data_dir}/documents.parquet")
    result = license_scan(spark, data_dir)
    with duckdb.connect() as connection:
        connection.register(
            "documents", spark.read.parquet(f"{data_dir}/documents.parquet").toArrow()
        )
        expected = pa.table(connection.sql(BASE_PHRASE_COUNTS_SQL))
    assert_same_rows(result.select(*expected.column_names), expected)
    assert not re.search("Python|Exchange", get_physical_plan(result))
