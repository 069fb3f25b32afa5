"""A convolutional text classifier (Kim, 2014): hashed word embeddings, filters of several widths, max pooling."""

from __future__ import annotations

from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.random import Generator

from tastegrid.kernels.arrays import iter_chunk_slices
from tastegrid.llm.kernels.logistic import sigmoid
from tastegrid.llm.kernels.words import TokenizedTexts

MAX_BATCH_POSITIONS = 16_384
MAX_BATCH_BYTES = 8 << 20
VALIDATION_INTERVAL = 6
PRIOR_TEXTS = 8


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        hash_bits: Number of bits per word hash. Colliding words share an embedding.
        stem_bytes: Byte lengths of word prefixes that are also hashed. Their embeddings are added to the word's.
        min_texts: Minimum document frequency in the training set. Rarer hashes are dropped and embed to zero.
        dimensions: Embedding size.
        widths: Filter widths, in words.
        filters_per_width: Number of filters of each width.
        epochs: Number of training epochs. The one with the lowest loss on a held-out sixth of the sample is kept.
        batch_size: Number of texts per Adam step.
        learning_rate: Adam step size.
        seed: Random seed for weight initialization and shuffling.
    """

    hash_bits: int = 40
    stem_bytes: tuple[int, ...] = (5, 7)
    min_texts: int = 3
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.01
    seed: int = 0


@dataclass
class Network:
    """Vocabulary ``hashes`` and model weights. The last row of ``embeddings`` is a zero vector for unknown hashes."""

    settings: NetworkSettings
    hashes: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        words = TokenizedTexts.of(texts)
        vectors = self.embed(self.rows_of(_hash_words(words, self.settings)))
        return sigmoid(
            [self.logit(vectors.take(ids, axis=0)) for ids in words.by_text(words.ids)]
        )

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            self.hashes.get_indexer(hashes.ravel())
            .reshape(hashes.shape)
            .astype(np.int32)
        )

    def embed(self, rows: np.ndarray) -> np.ndarray:
        """Return one vector per word by summing its word and stem embeddings."""
        return sum(self.embeddings.take(indices, axis=0) for indices in rows)

    def logit(self, vectors: np.ndarray) -> float:
        return float(self.pool(vectors)[0] @ self.output + self.output_bias[0])

    def pool(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start position of the window that produced it."""
        n_inputs = self.filters.shape[1]
        padded = np.concatenate([vectors.ravel(), np.zeros(n_inputs, vectors.dtype)])
        strides = (self.settings.dimensions * padded.itemsize, padded.itemsize)
        windows = np.ndarray(
            (len(vectors) + 1, n_inputs), padded.dtype, padded, strides=strides
        )
        maxima = np.full(len(self.filters), -np.inf)
        positions = 0
        for start in range(0, len(windows), MAX_BATCH_POSITIONS):
            feature_maps = (
                self.filters @ windows[start : start + MAX_BATCH_POSITIONS].copy().T
            )
            argmax = feature_maps.argmax(axis=1)
            batch_max = feature_maps[np.arange(len(argmax)), argmax]
            maxima, positions = np.maximum(batch_max, maxima), np.where(
                batch_max > maxima, argmax + start, positions
            )
        return np.maximum(maxima + self.filter_bias, 0), positions


class _Adam:
    """Adam optimizer for a single weight array, with support for sparse row updates."""

    def __init__(self, weights: np.ndarray, learning_rate: float) -> None:
        self._weights, self._rate = weights, learning_rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(
        self, gradient: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> None:
        self._steps += 1
        self._mean[rows] += 0.1 * (gradient - self._mean[rows])
        self._square[rows] += 0.01 * (gradient**2 - self._square[rows])
        denominator = np.sqrt(self._square[rows] / (1 - 0.99**self._steps)) + 1e-3
        self._weights[rows] -= (
            self._rate * self._mean[rows] / (1 - 0.9**self._steps) / denominator
        )


def train_network(
    texts: list[bytes],
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Train a network with backpropagation.

    With no training data the model predicts 0.5. With a single class it always predicts that class.
    """
    rng = np.random.default_rng(settings.seed)
    hashes, word_ids = _index_words(texts, settings)
    is_validation = (
        np.arange(len(texts)) % VALIDATION_INTERVAL == VALIDATION_INTERVAL - 1
    )
    train_idx = np.flatnonzero(~is_validation)
    val_idx = np.flatnonzero(is_validation)
    network = _init_network(
        hashes, [word_ids[i] for i in train_idx], labels[train_idx], settings, rng
    )
    rows = network.rows_of(hashes)

    def compute_validation_loss() -> float:
        vectors = network.embed(rows)
        logits = np.array([network.logit(vectors[word_ids[i]]) for i in val_idx])
        return (np.logaddexp(0, logits) - labels[val_idx] * logits).sum()

    weights = (
        network.embeddings,
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
    )
    optimizers = [_Adam(array, settings.learning_rate) for array in weights]
    best_network, best_loss = network, np.inf
    for _ in range(settings.epochs):
        shuffled_idx = rng.permutation(train_idx)
        for start in range(0, len(shuffled_idx), settings.batch_size):
            batch_idx = shuffled_idx[start : start + settings.batch_size]
            batch = [rows.take(word_ids[i], axis=1) for i in batch_idx]
            active_rows, grad_embeddings, *dense_grads = compute_gradients(
                network, batch, labels[batch_idx]
            )
            optimizers[0].step(grad_embeddings, active_rows)
            for optimizer, gradient in zip(optimizers[1:], dense_grads):
                optimizer.step(gradient)
        if (loss := compute_validation_loss()) <= best_loss:
            best_network, best_loss = deepcopy(network), loss
    return best_network


def compute_gradients(
    network: Network, batch: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the embedding rows to update and the gradient of the batch's mean log loss for each weight array."""
    max_width = max(network.settings.widths)
    pooled, argmax_rows = [], []
    for rows in batch:
        activations, positions = network.pool(network.embed(rows))
        pooled.append(activations)
        argmax_rows.append(
            np.hstack([rows, np.full((len(rows), max_width), -1)])[
                :, positions[:, None] + np.arange(max_width)
            ]
        )
    pooled, argmax_rows = np.array(pooled), np.stack(argmax_rows, axis=1)

    grad_logits = (
        sigmoid(pooled @ network.output + network.output_bias) - labels
    ) / len(batch)
    grad_pooled = grad_logits[:, None] * network.output * (pooled > 0)
    inputs = network.embed(argmax_rows)
    grad_filters = np.einsum(
        "bf,bfi->fi", grad_pooled, inputs.reshape(*pooled.shape, -1)
    ) * _filter_mask(network.settings)
    grad_inputs = (grad_pooled[:, :, None] * network.filters).reshape(
        -1, network.settings.dimensions
    )
    active_rows, inverse_idx = np.unique(argmax_rows.ravel(), return_inverse=True)
    grad_rows = np.column_stack(
        [
            np.bincount(inverse_idx, np.tile(channel, len(argmax_rows)))
            for channel in grad_inputs.T
        ]
    )
    in_vocab = active_rows >= 0
    return (
        active_rows[in_vocab],
        grad_rows[in_vocab],
        grad_filters,
        grad_pooled.sum(0),
        grad_logits @ pooled,
        grad_logits.sum(keepdims=True),
    )


def _init_network(
    hashes: np.ndarray,
    word_ids: list[np.ndarray],
    labels: np.ndarray,
    settings: NetworkSettings,
    rng: Generator,
) -> Network:
    """Initialize small random weights, setting one embedding channel per hash type to the hash's log odds of label 1.

    Max pooling propagates the gradient to only one window per filter. With fully random initialization,
    that window would rarely contain the one predictive word among thousands.
    """
    unique_hashes, inverse_idx = np.unique(hashes, return_inverse=True)
    doc_freq = np.zeros((2, len(unique_hashes)))
    channels = np.zeros(len(unique_hashes), int)
    channels[inverse_idx] = np.arange(len(hashes))[:, None]
    for ids, label in zip(word_ids, labels):
        doc_freq[label, inverse_idx.take(ids, axis=1)] += 1
    in_vocab = doc_freq.sum(axis=0) >= settings.min_texts
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    log_odds = np.log(
        (doc_freq[1] / positive_rate + PRIOR_TEXTS)
        / (doc_freq[0] / (1 - positive_rate) + PRIOR_TEXTS)
    )

    embeddings = np.zeros((in_vocab.sum() + 1, settings.dimensions), np.float32)
    embeddings[:-1] = rng.normal(0, 0.05, embeddings[:-1].shape)
    embeddings[np.arange(in_vocab.sum()), channels[in_vocab]] = log_odds[in_vocab]
    mask = _filter_mask(settings)
    filters = (rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32)
    filters[np.arange(len(filters)), np.arange(len(filters)) % len(hashes)] += 1
    filter_bias = -rng.uniform(0, 2, len(filters))
    output = rng.uniform(0, 0.2, len(filters))
    output_bias = np.log([positive_rate / (1 - positive_rate)])
    return Network(
        settings,
        pd.Index(unique_hashes[in_vocab]),
        embeddings,
        filters,
        filter_bias,
        output,
        output_bias,
    )


def _filter_mask(settings: NetworkSettings) -> np.ndarray:
    """Return a mask that restricts each filter to its own width within the widest window."""
    input_sizes = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    return np.arange(input_sizes.max()) < input_sizes[:, None]


def _index_words(
    texts: list[bytes], settings: NetworkSettings
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return a hash matrix with one column per word, and the column indices of each text's words."""
    hash_chunks = [np.empty((1 + len(settings.stem_bytes), 0), np.uint64)]
    word_ids = []
    for chunk in iter_chunk_slices(
        np.array([len(text) for text in texts], int), MAX_BATCH_BYTES
    ):
        words = TokenizedTexts.of(texts[chunk])
        word_ids += words.by_text(
            words.ids + sum(hashes.shape[1] for hashes in hash_chunks)
        )
        hash_chunks.append(_hash_words(words, settings))
    return np.hstack(hash_chunks), word_ids


def _hash_words(words: TokenizedTexts, settings: NetworkSettings) -> np.ndarray:
    hashes_by_type = [
        words.vocabulary_hashes(),
        *map(words.stem_hashes, settings.stem_bytes),
    ]
    return np.stack(hashes_by_type) >> (64 - settings.hash_bits)
