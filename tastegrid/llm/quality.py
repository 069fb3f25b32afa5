"""Text quality classifier that compares compressed sizes under dictionaries trained on good and bad text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from tastegrid.llm.kernels.logistic import fit_logistic, sigmoid
from tastegrid.llm.labelled import CLASSES, SampleLimits, draw_stratified_sample
from tastegrid.llm.texts import map_texts

# Long texts mostly compress against their own content. Chunking keeps compression dependent on the trained dictionaries.
CHUNK_BYTES = 256
# Smoothing for short texts, which carry little signal: at this size, half of the score comes from the class prior.
SHORT_TEXT_BYTES = 64
COMPRESSION_LEVEL = 3
CALIBRATION_FOLDS = 3
N_FEATURES = 4
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Zstandard dictionaries for bad and good text, and a logistic model mapping compression features to a probability."""

    dictionaries: list[bytes]
    weights: np.ndarray

    @staticmethod
    def fit(
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleLimits = SampleLimits(texts=1500, n_bytes=8 << 20),
        dictionary_bytes: int = 96 << 10,
    ) -> QualityClassifier:
        """Train on a sample of ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``), where 1 means good.

        The logistic model is fitted on out-of-fold features. With no labels every text scores 0.5,
        and with only one class every text is predicted to belong to it.
        """
        sample = draw_stratified_sample(docs, labels, limits)
        texts = np.array(sample.texts, object)
        folds = np.arange(len(sample.texts)) % CALIBRATION_FOLDS
        features = np.empty((len(texts), N_FEATURES))
        for fold in np.unique(folds):
            dictionaries = _train_dictionaries(
                texts[folds != fold], sample.labels[folds != fold], dictionary_bytes
            )
            features[folds == fold] = _compression_features(
                dictionaries, texts[folds == fold]
            )
        weights = fit_logistic(features, sample.labels)
        weights[0] += sample.prior_shift
        return QualityClassifier(
            _train_dictionaries(texts, sample.labels, dictionary_bytes), weights
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good.

        Null is treated as empty and gets the average score of very short texts.
        """
        return map_texts(
            lambda texts: sigmoid(
                _compression_features(self.dictionaries, texts) @ self.weights
            ),
            "double",
            text,
        )

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``threshold``, unchanged. Each row is scored independently."""
        return docs.filter(self.score() >= threshold)


def _compression_features(dictionaries: list[bytes], texts: list[bytes]) -> np.ndarray:
    """Return each text's features: intercept, length-based confidence, and the good dictionary's per-byte saving and cost.

    Saving and cost get separate coefficients because bad text varies widely while good text is tightly clustered.
    """
    compress_bad, compress_good = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dictionary, write_dict_id=False
        ).compress
        for dictionary in map(zstandard.ZstdCompressionDict, dictionaries)
    )
    bytes_saved = np.array(
        [
            sum(
                len(compress_bad(chunk)) - len(compress_good(chunk))
                for chunk in _split_into_chunks(text)
            )
            for text in texts
        ]
    )
    sizes = np.array([len(text) for text in texts])
    ratios = np.array([sizes, bytes_saved.clip(min=0), bytes_saved.clip(max=0)]) / (
        sizes + SHORT_TEXT_BYTES
    )
    return np.column_stack([np.ones(len(texts)), *ratios])


def _train_dictionaries(
    texts: np.ndarray, labels: np.ndarray, n_bytes: int
) -> list[bytes]:
    chunks_by_class = (
        [chunk for text in texts[labels == label] for chunk in _split_into_chunks(text)]
        for label in CLASSES
    )
    return [_train_dictionary(chunks, n_bytes) for chunks in chunks_by_class]


def _train_dictionary(chunks: list[bytes], n_bytes: int) -> bytes:
    """Train a dictionary, or return the concatenated chunks if they are small enough to use directly."""
    if sum(map(len, chunks)) <= max(n_bytes, 8 * CHUNK_BYTES):
        return b"".join(chunks)
    return zstandard.train_dictionary(
        n_bytes, chunks, k=256, d=8, split_point=1.0, level=COMPRESSION_LEVEL
    ).as_bytes()


def _split_into_chunks(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * index // n_chunks : len(text) * (index + 1) // n_chunks]
        for index in range(n_chunks)
    ]
