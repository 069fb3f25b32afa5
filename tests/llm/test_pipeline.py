"""End-to-end tests of the pipeline stages and reports, using sample documents plus synthetic edge cases."""

from hashlib import sha256

import pytest

from corpus_pipeline import STAGES, run
from tastegrid.llm import queries
from tastegrid.sources.workspace import materialize
from tests.comparing import rows_of
from tests.llm.corpus import replace_random_words, table, add_conflicting_columns

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
JUNK, ORIGINAL, COPY, NEAR_COPY, QUOTING, LEAK, EMPTY, MISSING = range(10_000, 10_008)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def planted_dir(spark, medium_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    docs, labels, benchmark = (
        spark.read.parquet(f"{medium_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_docs = (
        docs.join(labels, "doc_id")
        .filter("quality = 1 AND lang = 'en' AND n_chars > 3000")
        .orderBy("doc_id")
    )
    first, second, third = (
        " ".join(reversed(row.text.split())) for row in high_quality_docs.take(3)
    )
    edge_cases = {
        JUNK: first.replace(" ", "### "),
        ORIGINAL: first,
        COPY: first,
        NEAR_COPY: replace_random_words(first, 0, 3),
        QUOTING: f"{second}\n[{first[500:1200]}]",
        LEAK: f"{third[:1500]} {benchmark.orderBy('item_id').first().text}",
        EMPTY: "",
        MISSING: None,
        None: "of the",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*edge_cases.items(), (ORIGINAL, first)]
    ]
    docs = add_conflicting_columns(
        docs.union(table(spark, rows, DOCUMENT_SCHEMA)),
        "score",
        "digest",
        "repeats",
        "token_ids",
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_handles_its_edge_cases(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes, texts, dropped_ids = (
        docs.dtypes,
        dict(rows_of(docs, "doc_id", "text")),
        [],
    )
    original_texts = dict(texts)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, planted_dir))
        assert docs.dtypes == input_dtypes
        previous_texts, texts = texts, dict(rows_of(docs, "doc_id", "text"))
        dropped_ids.append(
            sorted(doc_id for doc_id in previous_texts.keys() - texts if doc_id >= JUNK)
        )
    assert dropped_ids == [[JUNK], [COPY, NEAR_COPY, MISSING], [], [LEAK]]
    assert (
        texts[QUOTING].endswith("\n[]") and texts[ORIGINAL] == original_texts[ORIGINAL]
    )
    assert (
        docs.count() == len(texts)
        and docs.filter("NOT n_chars <=> length(text)").isEmpty()
    )

    token_rows = run(spark, planted_dir).collect()
    assert {row.doc_id for row in token_rows} == set(texts) and len(token_rows) == len(
        texts
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in token_rows
    )


def test_empty_corpus_produces_no_tokens(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).collect() == []


def test_reports_match_worked_example(spark, tmp_path):
    docs = [(1, None), (2, "x" * 150 + " Quiz é")]
    data_dir = str(tmp_path)
    table(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = table(
        spark, [(9, "quiz"), (10, "QUIZ, é")], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    pages = table(
        spark,
        [(1, None, "<p>é😀"), (2, "u", None)],
        "page_id bigint, url string, html string",
    )
    pages.write.parquet(f"{data_dir}/pages.parquet")

    expected_repeats = [(1, 0, 0, 0, digest("")), (2, 158, 149, 1, digest("x Quiz é"))]
    assert rows_of(queries.suffix_array_dedup(spark, data_dir)) == expected_repeats
    expected_overlaps = [
        (1, 0, 0, 0, digest(""), False, []),
        (2, 3, 2, 2, digest("10,9"), True, [(151, 158)]),
    ]
    assert (
        rows_of(queries.benchmark_decontamination(spark, data_dir)) == expected_overlaps
    )
    null_text_row, encoded_row = rows_of(queries.byte_bpe_round_trip(spark, data_dir))
    assert null_text_row == (1, 0, digest(""), digest("")) and encoded_row[3] == digest(
        docs[1][1]
    )
    assert rows_of(queries.html_main_text(spark, data_dir)) == [
        (1, None, "é😀", 2),
        (2, "u", "", 0),
    ]
