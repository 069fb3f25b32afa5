"""Toxicity scoring with a convolutional network, and per-language threshold tuning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.kernels.convolution import Network, NetworkSettings, train_network
from tastegrid.llm.labelled import (
    SampleLimits,
    get_consistent_labels,
    draw_stratified_sample,
)
from tastegrid.llm.texts import map_texts
from tastegrid.operators.joins import join_lookup

DEFAULT_THRESHOLD = 0.5
THRESHOLD_STEPS = 1024


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained network whose only input is the text. Model size is bounded by the size of the training sample."""

    network: Network

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        sample_limits: SampleLimits = SampleLimits(texts=3000, n_bytes=16 << 20),
        settings: NetworkSettings = NetworkSettings(),
    ) -> ToxicityClassifier:
        """Train on a stratified sample of ``doc_id, text`` and ``doc_id, label``, where label 1 means toxic.

        With no labels, every text scores 0.5. With a single class, every text is predicted as that class.
        """
        sample = draw_stratified_sample(docs, labels, sample_limits)
        network = train_network(sample.texts, sample.labels, settings)
        network.output_bias += sample.prior_shift
        return ToxicityClassifier(network)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic.

        Null is treated as empty and scores the same as text containing only out-of-vocabulary words.
        """
        return map_texts(self.network.score, "double", text, slice_bytes=2 << 20)


def tune_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_per_class: int = 20
) -> DataFrame:
    """Return ``lang, threshold``, maximizing F1 per language over all labelled rows of ``doc_id, lang, score``.

    Ties go to the threshold closest to 0.5. Languages with fewer than ``min_per_class`` rows in
    either class are omitted. A null ``lang`` is treated as a separate language.
    """
    labelled = scores.select("doc_id", "lang", "score").join(
        get_consistent_labels(labels), "doc_id"
    )
    histogram = labelled.groupBy(
        "lang", F.floor(F.col("score") * THRESHOLD_STEPS).alias("step")
    ).agg(F.count("*").alias("n"), F.sum("label").alias("n_toxic"))
    lang_window = Window.partitionBy("lang")
    descending_window = lang_window.orderBy(F.desc("step"))
    n_toxic = F.sum("n_toxic").over(lang_window)
    # All thresholds above the next lower non-empty bin, up to the current bin, flag the same rows.
    min_equivalent_step = F.lead("step", 1, -1).over(descending_window) + 1
    nearest_step = F.greatest(
        min_equivalent_step, F.least("step", F.lit(DEFAULT_THRESHOLD * THRESHOLD_STEPS))
    )
    candidates = histogram.select(
        "lang",
        (nearest_step / THRESHOLD_STEPS).alias("threshold"),
        (
            2
            * F.sum("n_toxic").over(descending_window)
            / (F.sum("n").over(descending_window) + n_toxic)
        ).alias("f1"),
        F.least(n_toxic, F.sum("n").over(lang_window) - n_toxic).alias("n_rarer"),
    )
    ranking_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    eligible_candidates = candidates.filter(F.col("n_rarer") >= min_per_class)
    return eligible_candidates.groupBy("lang").agg(
        F.max(ranking_key)["threshold"].alias("threshold")
    )


def flag_toxic(scores: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Set ``threshold`` and ``flagged`` on rows with ``lang, score``. Languages without a threshold default to 0.5."""
    keyed_scores = scores.select(
        F.xxhash64("lang").alias("language"), F.struct("*").alias("row")
    )
    joined = join_lookup(
        keyed_scores,
        thresholds.select(F.xxhash64("lang").alias("language"), "threshold"),
        "language",
        "left",
    )
    row = F.col("row").withField(
        "threshold", F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    )
    return (
        joined.select(row.alias("row"))
        .select("row.*")
        .withColumn("flagged", F.col("score") >= F.col("threshold"))
    )
