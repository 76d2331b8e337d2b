"""Language identification with a small byte-level convolutional network.

The network consists of a byte embedding, convolution filters of several widths, global max pooling
and a softmax classifier. Each text is split into fixed-length windows, and its prediction is the
mean of the window probabilities, weighted by byte count. The network is trained with NumPy on a
bounded sample, and inference needs no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import regex
from numpy.lib.stride_tricks import as_strided, sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from dealtally.llm.arrays import expand_ranges, offsets
from dealtally.llm.frames import add_batch_columns, text_bytes
from dealtally.llm.training import TrainingSample, draw_training_sample

UNDETERMINED = "und"
MIN_SCORE = 0.5

_WINDOW_BYTES = 128
_FILTER_WIDTHS = np.repeat([2, 3, 5], 16)
_MAX_FILTER_WIDTH = int(_FILTER_WIDTHS.max())
_EMBEDDING_DIM = 8
# Windows are padded with a byte that never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02


def train_language_model(
    documents: DataFrame,
    label: str = "lang",
    sample_bytes: int = 8_000_000,
    steps: int = 600,
) -> LanguageModel:
    """Train a model to predict the ``label`` column on at most ``sample_bytes`` of labelled text."""
    sample = draw_training_sample(documents, documents, label, sample_bytes)
    languages = sample.classes or [UNDETERMINED]
    rng = np.random.default_rng(0)
    network = _Network.initial(len(languages), rng)
    if len(languages) > 1:
        _train(network, sample, steps, rng)
    return LanguageModel(languages, network)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, using the full text as the only input.

    Null texts and texts without letters get ``und`` with score 0. If the model was trained without
    labels, all other texts get ``und`` with score 1. Ties are broken by language name, ascending.
    Duplicate rows get identical results, existing output columns are overwritten, and empty input
    returns no rows.
    """
    return add_batch_columns(
        documents, model.predict, "lang_pred string, lang_score double", text_bytes()
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unmodified documents that :func:`identify_language` scores ``min_score`` or more."""
    scored_df = identify_language(
        documents.select("text", struct("*").alias("row")), model
    )
    return scored_df.where(col("lang_score") >= min_score).select("row.*")


class LanguageModel(NamedTuple):
    languages: list[str]
    network: _Network

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its probability."""
        reader = _WindowReader(texts)
        window_counts = np.maximum(-(-reader.sizes // _WINDOW_BYTES), 1)
        text_indices = np.arange(len(texts)).repeat(window_counts)
        starts = (
            expand_ranges(np.zeros_like(window_counts), window_counts) * _WINDOW_BYTES
        )
        remaining_bytes = reader.sizes[text_indices] - starts
        windows = reader.windows(text_indices, starts, remaining_bytes)

        batches = np.array_split(windows, -(-len(windows) // _BATCH_SIZE))
        window_probs = np.concatenate(
            [self.network.probabilities(batch) for batch in batches]
        )
        weighted_probs = window_probs * remaining_bytes.clip(1, _WINDOW_BYTES)[:, None]
        scores = np.add.reduceat(weighted_probs, offsets(window_counts)[:-1])

        letter_pattern = regex.compile(r"\p{L}")
        has_letter = [
            bool(letter_pattern.search(text.decode(errors="replace"))) for text in texts
        ]
        predictions = np.where(
            has_letter, np.array(self.languages)[scores.argmax(axis=1)], UNDETERMINED
        )
        return (
            predictions.tolist(),
            scores.max(axis=1) / scores.sum(axis=1) * has_letter,
        )


class _WindowReader:
    """Extracts byte windows from texts, overlapping them so no n-gram is lost at a boundary."""

    def __init__(self, texts: list[bytes]) -> None:
        self._bounds = offsets([len(text) for text in texts])
        self.sizes = np.diff(self._bounds)
        data = np.frombuffer(
            b"".join(texts).lower() + bytes(_WINDOW_BYTES + _MAX_FILTER_WIDTH), np.uint8
        )
        self._from_each_byte = sliding_window_view(
            data, _WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
        )

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return one padded row of bytes per window."""
        windows = self._from_each_byte[self._bounds[text_indices] + starts]
        windows[np.arange(windows.shape[1]) >= lengths[:, None]] = _PADDING_BYTE
        return windows


class _Network(NamedTuple):
    """Network parameters. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, class_count: int, rng: np.random.Generator) -> _Network:
        filter_count = len(_FILTER_WIDTHS)
        weights = (
            rng.normal(0, 0.5, (256, _EMBEDDING_DIM)),
            rng.normal(0, 0.2, (filter_count, _MAX_FILTER_WIDTH * _EMBEDDING_DIM))
            * _build_filter_mask(),
            np.zeros(filter_count),
            rng.normal(0, 0.1, (filter_count, class_count)),
            np.zeros(class_count),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._classify(self._convolve(windows).max(axis=0).T)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> _Network:
        """Return the gradient of the mean cross-entropy loss for each network parameter."""
        feature_maps = self._convolve(windows)
        features, logit_grads = self._classify(feature_maps.max(axis=0).T)
        row_indices = np.arange(len(labels))
        logit_grads[row_indices, labels] -= 1
        logit_grads /= len(labels)
        pooled_grads = logit_grads @ self.output.T * (features > 0)

        # Max pooling only propagates gradients to the bytes at each filter's argmax.
        max_positions = feature_maps.argmax(axis=0).T
        patch_bytes = windows[
            row_indices[:, None, None],
            max_positions[..., None] + np.arange(_MAX_FILTER_WIDTH),
        ]
        patches = self.embedding[patch_bytes].reshape(*pooled_grads.shape, -1)
        patch_grads = (pooled_grads[..., None] * self.filters).reshape(
            -1, _EMBEDDING_DIM
        )
        return _Network(
            np.stack(
                [
                    np.bincount(patch_bytes.ravel(), column, 256)
                    for column in patch_grads.T
                ],
                axis=1,
            ),
            np.einsum("wf,wfk->fk", pooled_grads, patches) * _build_filter_mask(),
            pooled_grads.sum(axis=0),
            features.T @ logit_grads,
            logit_grads.sum(axis=0),
        )

    def _convolve(self, windows: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed as ``[position, filter, window]``."""
        embedded = np.ascontiguousarray(
            self.embedding.take(windows.T, axis=0).transpose(0, 2, 1)
        )
        # This layout makes each position's inputs a contiguous matrix, which avoids a copy.
        shape = _WINDOW_BYTES, _MAX_FILTER_WIDTH * _EMBEDDING_DIM, len(windows)
        strides = (
            np.array([_EMBEDDING_DIM * len(windows), len(windows), 1])
            * embedded.itemsize
        )
        return self.filters @ as_strided(embedded, shape, strides, writeable=False)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    return (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_DIM)
        < _FILTER_WIDTHS[:, None] * _EMBEDDING_DIM
    )


def _train(
    network: _Network, sample: TrainingSample, steps: int, rng: np.random.Generator
) -> None:
    """Train in place with Adam and learning rate decay on random, often truncated, windows."""
    reader = _WindowReader(sample.texts)
    sample_weights = 1 / np.bincount(sample.labels)[sample.labels]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    batches = rng.choice(
        len(sample_weights),
        (steps, _BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )
    for step, text_indices in enumerate(batches, start=1):
        lengths = np.minimum(
            rng.integers(_MAX_FILTER_WIDTH, _WINDOW_BYTES * 3 // 2, _BATCH_SIZE),
            reader.sizes[text_indices],
        )
        starts = rng.integers(0, reader.sizes[text_indices] - lengths + 1)
        gradients = network.gradients(
            reader.windows(text_indices, starts, lengths), sample.labels[text_indices]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
