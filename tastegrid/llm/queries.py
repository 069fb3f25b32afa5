"""Queries that run each operator on a full table, given a Spark session and a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.byte_bpe import ByteBpe
from tastegrid.llm.chat import render_per_speaker
from tastegrid.llm.decontamination import find_overlap
from tastegrid.llm.labelled import is_held_out
from tastegrid.llm.licenses import scan_licenses
from tastegrid.llm.near_duplicates import cluster_near_duplicates
from tastegrid.llm.neighbours import nearest_neighbours
from tastegrid.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from tastegrid.llm.repeated_passages import find_repeats
from tastegrid.llm.tables import read_corpus_table
from tastegrid.llm.texts import bytes_outside, utf8
from tastegrid.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityClassifier,
    flag_toxic,
    tune_language_thresholds,
)
from tastegrid.llm.web_pages import extract_main_text
from tastegrid.sources.workspace import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep in each cluster."""
    clusters = cluster_near_duplicates(_read_texts(spark, data_dir))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the threshold for its language."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir, "toxic")
    scores = materialize(
        docs.select(
            "doc_id",
            "lang",
            ToxicityClassifier.fit(docs, labels).score().alias("score"),
        )
    )
    flagged = flag_toxic(scores, materialize(tune_language_thresholds(scores, labels)))
    return flagged.select(
        *_prediction_columns(DEFAULT_THRESHOLD), "lang", "threshold", "flagged"
    )


def vantage_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, one_query_in: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``one_query_in``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % one_query_in == 0), vectors, k
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return render_per_speaker(read_corpus_table(spark, data_dir, "conversations"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    encoded = _read_texts(spark, data_dir).select(
        "doc_id", load_corpus_tokenizer(tokenizer_dir).round_trip("text").alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        _hash_string_array(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark n-grams, and the byte spans to remove."""
    overlaps = find_overlap(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlaps.select("doc_id", "overlap.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _hash_string_array(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
        "byte_spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    score = fit_corpus_quality_classifier(spark, data_dir).score()
    return (
        _read_texts(spark, data_dir)
        .withColumn("score", score)
        .select(*_prediction_columns(QUALITY_THRESHOLD))
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document duplicates earlier 100-byte substrings, and hash the remaining bytes."""
    docs_with_repeats = find_repeats(_read_texts(spark, data_dir))
    return docs_with_repeats.withColumn(
        "kept", bytes_outside("text", "repeats")
    ).select(
        "doc_id",
        F.length(utf8("text")).cast("bigint").alias("n_bytes"),
        (F.length(utf8("text")) - F.length("kept")).cast("bigint").alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses and rights notices found in each document, with their positions."""
    scanned = _read_texts(spark, data_dir).select(
        "doc_id", F.inline_outer(F.array(scan_licenses("text")))
    )
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def fit_corpus_quality_classifier(
    spark: SparkSession, data_dir: str
) -> QualityClassifier:
    """Fit a quality classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    return QualityClassifier.fit(
        _read_texts(spark, data_dir), _read_training_labels(spark, data_dir, "quality")
    )


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return ByteBpe.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def _hash_string_array(strings: Column) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)
