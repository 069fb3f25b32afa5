"""Pipeline that converts raw documents into a tokenized training corpus."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("minhash_near_dedup", stages.keep_one_per_class),
    ("suffix_array_dedup", stages.cut_repeated_passages),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``. Each stage writes Parquet output that the next stage reads."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
