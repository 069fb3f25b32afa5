"""Size-limited stratified sampling of labelled texts for classifier training."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.kernels.arrays import column
from tastegrid.llm.texts import utf8

CLASSES = (0, 1)


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the number of sampled texts and their total bytes. Texts are never truncated."""

    texts: int
    n_bytes: int


@dataclass(frozen=True)
class Sample:
    """Deterministically shuffled texts. ``prior_shift`` adjusts sample log odds to the full label distribution."""

    texts: list[bytes]
    labels: np.ndarray
    prior_shift: float


def is_held_out(n_buckets: int = 5) -> Column:
    """Return whether ``doc_id`` is in the holdout set, one of ``n_buckets`` hash buckets. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_buckets).eqNullSafe(0)


def get_consistent_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document whose labels all agree, ignoring labels other than 0 or 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(*CLASSES)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("greatest")
    )
    return label_ranges.filter("label = greatest").select(
        "doc_id", F.col("label").cast("int")
    )


def draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample each class by id hash, so rare classes are well represented and results do not depend on partitioning.

    The sampled ids are few enough to broadcast, which avoids shuffling the corpus. Duplicate ids
    resolve to the lexicographically greatest text, and null texts are treated as empty.
    """
    labels = get_consistent_labels(labels).withColumn("draw", F.xxhash64("doc_id"))
    negative, positive = (
        labels.filter(F.col("label") == label).orderBy("draw").limit(limits.texts)
        for label in CLASSES
    )
    texts = docs.select("doc_id", utf8("text").alias("text")).filter(
        F.length("text") <= limits.n_bytes
    )
    candidates = texts.join(F.broadcast(negative.union(positive)), "doc_id").groupBy(
        "doc_id", "label", "draw"
    )
    candidates = candidates.agg(F.max("text").alias("text"))

    cumulative_bytes = F.sum("size").over(Window.partitionBy("label").orderBy("draw"))
    sizes = candidates.select(
        "doc_id", "label", "draw", F.length("text").alias("size")
    ).withColumn("so_far", cumulative_bytes)
    selected_ids = F.broadcast(
        sizes.filter(F.col("so_far") <= limits.n_bytes).select("doc_id")
    )
    sample = (
        candidates.join(selected_ids, "doc_id")
        .withColumn("draw", F.xxhash64("draw"))
        .toArrow()
        .sort_by("draw")
    )

    total_counts = dict(labels.groupBy("label").count().take(len(CLASSES)))
    sample_counts = np.bincount(column(sample, "label"), minlength=len(CLASSES))
    log_weights = [
        math.log((total_counts.get(label, 0) + 1) / (sample_counts[label] + 1))
        for label in CLASSES
    ]
    return Sample(
        sample["text"].to_pylist(),
        column(sample, "label"),
        log_weights[1] - log_weights[0],
    )
