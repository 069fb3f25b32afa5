"""Tests for the quality and toxicity classifiers on held-out data. Low-quality and toxic examples are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastegrid.llm.kernels.convolution import (
    NetworkSettings,
    compute_gradients,
    train_network,
)
from tastegrid.llm.labelled import SampleLimits, draw_stratified_sample
from tastegrid.llm.quality import QualityClassifier
from tastegrid.llm.queries import quality_scores, toxicity_scores
from tastegrid.llm.toxicity import (
    ToxicityClassifier,
    flag_toxic,
    tune_language_thresholds,
)
from tests.comparing import rows_of
from tests.llm.corpus import generate_text, table, add_conflicting_columns

LABEL_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [QualityClassifier, ToxicityClassifier]


@pytest.mark.parametrize(
    "query, label, cut",
    [(quality_scores, "quality", 0.3), (toxicity_scores, "toxic", 0.5)],
)
def test_accuracy_on_held_out_documents(spark, large_dir, query, label, cut):
    scores = query(spark, large_dir).toPandas()
    assert len(scores) == spark.read.parquet(f"{large_dir}/documents.parquet").count()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= cut)).all()
    )
    held_out = scores[scores.held_out].merge(
        spark.read.parquet(f"{large_dir}/labels.parquet").toPandas()
    )
    is_correct = held_out.predicted == held_out[label]
    assert (
        is_correct.mean() >= 0.97
        and is_correct.groupby(held_out[label]).mean().min() >= 0.85
    )


@pytest.mark.parametrize("query", [quality_scores, toxicity_scores])
def test_scores_are_independent_of_held_out_labels_and_language(
    spark, small_dir, tmp_path, query
):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    flipped = {
        name: F.expr(f"if(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("quality", "toxic")
    }
    labels.withColumns(flipped).write.parquet(f"{tmp_path}/labels.parquet")
    docs.withColumn("lang", F.lit("xx")).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        rows_of(query(spark, str(data_dir)), "doc_id", "score")
        for data_dir in (small_dir, tmp_path)
    )
    assert before == after


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize("label", [None, 0, 1], ids=["no labels", "only 0", "only 1"])
def test_handles_edge_case_rows_and_missing_or_single_class_labels(
    spark, classifier, label
):
    texts = [
        None,
        "",
        "?",
        "\0",
        generate_text(1, 40_000),
        "same",
        "same",
        *(generate_text(seed, 30) for seed in range(9)),
    ]
    docs = add_conflicting_columns(
        table(spark, [*enumerate(texts), (None, "x"), (5, "same")]),
        "label",
        "draw",
        "score",
    )
    model = classifier.fit(
        docs,
        table(
            spark, [(doc_id, label) for doc_id in [None, 0, *range(20)]], LABEL_SCHEMA
        ),
    )
    scores = [score for (score,) in docs.select(model.score()).collect()]
    assert len(scores) == len(texts) + 2
    assert all(
        score == 0.5 if label is None else round(score) == label for score in scores
    )
    assert docs.limit(0).select(model.score()).collect() == []


def test_sample_respects_limits_and_excludes_conflicting_labels(spark):
    docs = table(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(210)])
    labels = table(
        spark,
        [
            *((doc_id, int(doc_id < 4)) for doc_id in range(200)),
            (0, 0),
            (1, 1),
            (205, 7),
        ],
        LABEL_SCHEMA,
    )
    sample = draw_stratified_sample(docs, labels, SampleLimits(texts=20, n_bytes=75))
    assert sorted(
        int(text) for text, label in zip(sample.texts, sample.labels) if label
    ) == [1, 2, 3]
    assert np.bincount(sample.labels).tolist() == [
        7,
        3,
    ] and sample.prior_shift == pytest.approx(np.log(8 / 197))


def test_detects_toxic_word_at_end_of_long_text():
    texts = [
        f"{generate_text(seed, 60)} {'blorfhead' * (seed % 2)} {generate_text(-seed, 9)}".encode()
        for seed in range(301)
    ]
    network = train_network(texts, np.arange(301) % 2, NetworkSettings(epochs=8))
    clean_score, toxic_score = network.score(
        [
            generate_text(1, 50_000).encode(),
            f"{generate_text(1, 50_000)} blorfhead".encode(),
        ]
    )
    assert clean_score < 0.5 < toxic_score


def test_wider_filters_learn_word_order():
    labels = np.random.default_rng(0).integers(2, size=900)
    texts = [
        f"{generate_text(seed, 3)} {['blorf you', 'you blorf'][label]}".encode()
        for seed, label in enumerate(labels)
    ]
    network = train_network(texts[:800], labels[:800], NetworkSettings(epochs=10))
    assert (network.score(texts[800:]).round() == labels[800:]).mean() >= 0.95


def test_gradients_match_finite_differences():
    labels = np.arange(12) % 2
    network = train_network(
        [generate_text(seed, 30).encode() for seed in range(12)], labels
    )
    network.embeddings, network.filters = network.embeddings.astype(
        float
    ), network.filters.astype(float)
    network.filter_bias[:] = 0.1
    batch = list(
        np.random.default_rng(0).integers(len(network.hashes), size=(12, 3, 9))
    )

    def compute_loss() -> float:
        logits = np.array([network.logit(network.embed(indices)) for indices in batch])
        return (np.logaddexp(0, logits) - labels * logits).mean()

    row_indices, row_grads, *other_grads = compute_gradients(network, batch, labels)
    embedding_grads = np.zeros_like(network.embeddings)
    embedding_grads[row_indices] = row_grads
    params = [
        network.embeddings,
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    ]
    for param, gradient in zip(params, [embedding_grads, *other_grads]):
        loss_before = compute_loss()
        param += 1e-6 * gradient
        assert (compute_loss() - loss_before) / 1e-6 == pytest.approx(
            (gradient**2).sum(), rel=1e-3
        )


def test_tunes_decision_threshold_per_language(spark):
    class_scores = {
        "low": (0.0625, 0.25),
        None: (0.75, 0.875),
        "plain": (0.125, 0.875),
        "rare": (0.0625, 0.25),
    }
    rows = [
        (lang, scores[n % 2], n % 2)
        for lang, scores in class_scores.items()
        for n in range(4 if lang == "rare" else 40)
    ]
    scores_df = table(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id int, lang string, score double, label int",
    )
    thresholds = tune_language_thresholds(
        scores_df, scores_df.select("doc_id", "label")
    )
    assert rows_of(thresholds) == [(None, 769 / 1024), ("low", 0.25), ("plain", 0.5)]
    misclassified = flag_toxic(
        add_conflicting_columns(scores_df, "threshold", "row"), thresholds
    ).where("int(flagged) <> label")
    assert (
        rows_of(misclassified, "lang", "threshold", "row") == [("rare", 0.5, "row")] * 2
    )
