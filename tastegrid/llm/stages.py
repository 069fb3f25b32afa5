"""Pipeline stages from raw documents to token ids. Each takes a session, the input documents and the data directory.

Every stage but the last preserves its input columns, regardless of their names. Empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.decontamination import drop_contaminated
from tastegrid.llm.near_duplicates import drop_near_duplicates
from tastegrid.llm.queries import fit_corpus_quality_classifier, load_corpus_tokenizer
from tastegrid.llm.repeated_passages import remove_repeats
from tastegrid.llm.tables import materialize_step, read_corpus_table
from tastegrid.llm.texts import utf8

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. Only the text is scored, and null text is treated as empty."""
    return fit_corpus_quality_classifier(spark, data_dir).keep_good(docs)


def keep_one_per_class(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster, plus all rows with a null id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicates of earlier 100-byte substrings and recompute ``n_chars``. Keeps all rows; nulls stay null."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` and a ``round_trips`` flag per row. Null text is treated as empty."""
    round_trip = load_corpus_tokenizer().round_trip("text").alias("trip")
    return docs.select("doc_id", utf8("text").alias("original"), round_trip).selectExpr(
        "doc_id",
        "trip.ids AS token_ids",
        "bigint(size(trip.ids)) AS n_tokens",
        "trip.decoded = original AS round_trips",
    )


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages on the documents table. Each result is written to Parquet and deleted once the next is written."""
    if not stages:
        return read_corpus_table(spark, data_dir, "documents")
    return materialize_step(
        spark,
        lambda: stages[-1](spark, run_stages(spark, data_dir, stages[:-1]), data_dir),
    )
