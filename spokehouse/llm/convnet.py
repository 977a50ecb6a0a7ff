"""A small convolutional text classifier in numpy.

Based on Kim, "Convolutional Neural Networks for Sentence Classification", 2014: filters of several widths slide over
word embeddings, and the feature maps are max-pooled and fed to a logistic layer. As in the k-max pooling of
Kalchbrenner et al., 2014, each filter keeps several top activations rather than just the maximum. Combined with the
text length, these distinguish one isolated word in a long text from sustained abuse.

Each word is embedded using two hashes: one of the whole word and one of its prefix. Only hashes that recur in the
training texts get an embedding row. All others map to zero, so rare words do not collide with offensive ones. One
embedding channel is computed from counts rather than learned: the evidence that the word indicates the positive
class. It lets the network generalize from a few dozen positive examples, which it would otherwise overfit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from spokehouse.llm.words import Words
from spokehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STEM_BYTES = 6
_HASHES_PER_WORD = 2
_POOLED_RANKS = np.array([1, 2, 4, 8, 16])
_EVIDENCE_Z = 2.5


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters."""

    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    dimensions: int = 6
    min_texts_per_hash: int = 2
    steps: int = 600
    batch_size: int = 16
    learning_rate: float = 0.02
    embedding_rate: float = 0.5
    weight_decay: float = 1e-3
    dropout: float = 0.25
    seed: int = 0


def hashed_words(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to model input: a flat array with two 32-bit hashes per word."""
    words = Words.of(texts)
    hashes = (
        (words.hashes(_STEM_BYTES) >> np.array([0, 32], np.uint64))
        .astype(np.uint32)
        .ravel()
    )
    return [
        hashes[start:end] for start, end in pairwise(words.offsets * _HASHES_PER_WORD)
    ]


@dataclass(frozen=True)
class ConvClassifier:
    """The classifier's weights. Model size depends on the training sample, not on the corpus."""

    hashes: pd.Index
    embeddings: (
        np.ndarray
    )  # one row per hash, plus a final zero row; column 0 is the count-based evidence score
    filters: (
        np.ndarray
    )  # one row per filter, spanning `reach` word embeddings; narrower filters are zero-padded
    biases: np.ndarray  # one row per filter
    weights: (
        np.ndarray
    )  # one per filter and pooled rank, then the length weight and the intercept
    reach: int

    def scores(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the positive-class probability for each `hashed_words` result, assuming balanced classes."""
        logits = []
        for row_indices in self.rows(texts):
            feature_maps = (
                self.filters @ self.windows(self.embeddings.take(row_indices, axis=0)).T
            )
            feature_maps.sort(axis=1)
            activations = np.maximum(feature_maps[:, -_POOLED_RANKS] + self.biases, 0)
            logits.append(_build_features(activations, len(row_indices)) @ self.weights)
        return _sigmoid(np.array(logits))

    def rows(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Look up the embedding row indices for each text."""
        row_indices = self.hashes.get_indexer(np.concatenate(texts)).astype(np.int32)
        return np.split(row_indices, np.cumsum([len(text) for text in texts])[:-1])

    def windows(self, embedded: np.ndarray) -> np.ndarray:
        """Return one row per sliding window of `reach` words, zero-padded so that even an empty text can be pooled."""
        word_vectors = embedded.reshape(-1, _HASHES_PER_WORD * embedded.shape[1])
        num_windows = max(len(word_vectors) + self.reach - 1, _POOLED_RANKS[-1])
        windows = np.zeros((num_windows, self.reach, word_vectors.shape[1]), np.float32)
        for shift in range(self.reach):
            windows[shift : shift + len(word_vectors), -1 - shift] = word_vectors
        return windows.reshape(num_windows, -1)


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    config: TrainingConfig = TrainingConfig(),
) -> ConvClassifier:
    """Train a classifier on `hashed_words` output and 0/1 labels. Training is deterministic.

    If only one class is present, the model always predicts it. With no examples, it predicts the negative class.
    """
    rng = np.random.default_rng(config.seed)
    hashes, counts = _count_frequent_hashes(texts, labels, config.min_texts_per_hash)
    model = _initialize_model(hashes, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:-1], model.weights[-1] = 0, 10 if len(class_indices[1]) else -10
        return model

    # Use leave-one-out evidence during training to avoid target leakage and match what unseen texts will get.
    evidence = [_evidence_scores(counts, held_out) for held_out in np.eye(2)]
    row_indices = model.rows(texts)
    optimizer = _Adam([model.filters, model.biases, model.weights], config.weight_decay)
    for step in range(config.steps):
        batch = np.concatenate(
            [rng.choice(indices, config.batch_size // 2) for indices in class_indices]
        )
        dropout_masks = (
            rng.random((len(batch), len(model.filters), 1)) >= config.dropout
        ) / (1 - config.dropout)
        gradients = [
            _compute_gradients(
                model, row_indices[i], labels[i], evidence[labels[i]], mask
            )
            for i, mask in zip(batch, dropout_masks)
        ]
        *dense_grads, grad_rows, embedding_grads = map(np.stack, zip(*gradients))
        lr_scale = 1 - step / config.steps
        optimizer.step(
            [gradient.mean(axis=0) for gradient in dense_grads],
            config.learning_rate * lr_scale,
        )
        np.subtract.at(
            model.embeddings,
            grad_rows,
            (config.embedding_rate * lr_scale / len(batch) * embedding_grads).astype(
                "f4"
            ),
        )
        model.embeddings[-1] = 0
    model.embeddings[:, 0] = _evidence_scores(counts, np.zeros(2))
    return model


def _count_frequent_hashes(
    texts: Sequence[np.ndarray], labels: np.ndarray, min_texts: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the hashes found in at least `min_texts` texts, with their negative and positive document frequencies."""
    unique_hashes = [pd.unique(text) for text in texts]
    codes, hashes = pd.factorize(
        np.concatenate([np.empty(0, np.uint32), *unique_hashes])
    )
    bin_indices = 2 * codes + np.repeat(
        labels.astype(np.int8), list(map(len, unique_hashes))
    )
    counts = np.bincount(bin_indices, minlength=2 * len(hashes)).reshape(-1, 2)
    is_frequent = counts.sum(axis=1) >= min_texts
    return pd.Index(hashes[is_frequent]), counts[is_frequent]


def _evidence_scores(counts: np.ndarray, held_out: np.ndarray) -> np.ndarray:
    """Score each hash from 0 to 1 by how far the Wilson lower bound of its positive rate exceeds the base rate."""
    base_rate = (counts[:, 1].sum() + 1) / (counts.sum() + 2)
    negative, positive = np.maximum(counts - held_out, 0).T
    total = np.maximum(negative + positive, 1)
    z = _EVIDENCE_Z
    lower_bound = (
        positive + z * z / 2 - z * np.sqrt(positive * negative / total + z * z / 4)
    ) / (total + z * z)
    return np.append(np.maximum(lower_bound - base_rate, 0) / (1 - base_rate), 0)


def _initialize_model(
    hashes: pd.Index, config: TrainingConfig, rng: np.random.Generator
) -> ConvClassifier:
    widths = np.repeat(config.widths, config.filters_per_width)
    max_width = max(config.widths)
    filters = rng.normal(
        0, 0.3, (len(widths), max_width, _HASHES_PER_WORD * config.dimensions)
    ).astype(np.float32)
    filters[np.arange(max_width) >= widths[:, None]] = 0
    embeddings = np.zeros((len(hashes) + 1, config.dimensions), np.float32)
    weights = rng.normal(0, 0.1, len(widths) * len(_POOLED_RANKS) + 2)
    biases = np.full((len(widths), 1), 0.01)
    return ConvClassifier(
        hashes, embeddings, filters.reshape(len(widths), -1), biases, weights, max_width
    )


def _build_features(activations: np.ndarray, num_hashes: int) -> np.ndarray:
    """Build the logistic layer's input. The length feature is log10-scaled and centered at about 300 words."""
    return np.concatenate(
        [activations.ravel(), [np.log10(num_hashes / _HASHES_PER_WORD + 1) - 2.5, 1]]
    )


def _compute_gradients(
    model: ConvClassifier,
    row_indices: np.ndarray,
    label: int,
    evidence: np.ndarray,
    dropout_mask: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return one text's log-loss gradients for filters, biases and weights, then embedding indices and gradients.

    Gradients flow only to the windows selected by pooling.
    """
    embedded = model.embeddings.take(row_indices, axis=0)
    embedded[:, 0] = evidence[row_indices]
    windows = model.windows(embedded)
    feature_maps = model.filters @ windows.T
    pool_indices = feature_maps.argsort(axis=1)[:, -_POOLED_RANKS]
    pooled = np.take_along_axis(feature_maps, pool_indices, axis=1) + model.biases
    activation_mask = (pooled > 0) * dropout_mask
    features = _build_features(pooled * activation_mask, len(row_indices))

    error = _sigmoid(features @ model.weights) - label
    pooled_grads = (
        error * model.weights[: pooled.size].reshape(pooled.shape) * activation_mask
    )
    filter_grads = np.einsum("fk,fkw->fw", pooled_grads, windows[pool_indices]) * (
        model.filters != 0
    )
    positions = (
        pool_indices[:, :, None] - model.reach + 1
    ) * _HASHES_PER_WORD + np.arange(model.reach * _HASHES_PER_WORD)
    grad_rows = np.append(row_indices, -1)[positions.ravel().clip(-1, len(row_indices))]
    embedding_grads = (pooled_grads[:, :, None] * model.filters[:, None]).reshape(
        len(grad_rows), -1
    )
    return (
        filter_grads,
        pooled_grads.sum(axis=1, keepdims=True),
        error * features,
        grad_rows,
        embedding_grads,
    )


class _Adam:
    """Adam optimizer (Kingma and Ba) with L2 regularization. Updates the parameters in place."""

    def __init__(self, parameters: list[np.ndarray], weight_decay: float):
        self._states = [
            (param, np.zeros(param.shape), np.zeros(param.shape))
            for param in parameters
        ]
        self._decay, self._steps = weight_decay, 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        bias_correction = np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients
        ):
            regularized_grad = gradient + self._decay * param
            first_moment += 0.1 * (regularized_grad - first_moment)
            second_moment += 0.001 * (regularized_grad**2 - second_moment)
            param -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
