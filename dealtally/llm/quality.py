"""Document quality filtering with two heuristic rules and a calibrated logistic regression.

The features are the relative frequencies of word unigrams, word bigrams and character 2-grams and
4-grams, hashed into one weight vector. Feature hashing keeps the model size fixed, so scoring
needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealtally.llm import arrays
from dealtally.llm.frames import add_batch_columns, text_bytes
from dealtally.llm.training import (
    CalibratedClassifier,
    fit_calibrated,
    draw_training_sample,
)
from dealtally.llm.words import Words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
_BUCKET_BITS = 18
_CHARACTER_GRAMS = (2, 4)
_EPOCHS = 3
_LEARNING_RATE = 1.0


class Thresholds(NamedTuple):
    min_words: int = 10
    max_repeat_percent: int = 20
    min_probability: float = 0.5

    def fails_base(self, n_words, n_repeat_words):
        """Return whether a text is too short or too repetitive. Accepts columns or arrays."""
        is_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | is_repetitive


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_bytes: int = 4_000_000,
    thresholds: Thresholds = Thresholds(),
) -> CalibratedClassifier:
    """Train a calibrated quality classifier on at most ``sample_bytes`` of labelled text.

    ``labels`` must have ``doc_id`` and the column named by ``label`` (1 for good, 0 for bad). The
    model is fitted and calibrated only on sampled texts that pass the base rules, since the others
    are rejected regardless of their score. Null labels are ignored. If either class has fewer than
    two texts, the model predicts a constant probability, which is 0.5 when there are no labels.
    """
    sample = draw_training_sample(documents, labels, label, sample_bytes)
    n_words, *_, n_repeat_words = _compute_quality_metrics(sample.texts)
    filtered_sample = sample.where(~thresholds.fails_base(n_words, n_repeat_words))
    return fit_calibrated(NgramWeights.fit, filtered_sample)


def judge_quality(
    documents: DataFrame,
    model: CalibratedClassifier,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Add full-text metrics, the model's ``quality`` score, ``base_failed`` and ``kept``.

    - ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    - ``n_symbols`` counts occurrences of :data:`SYMBOLS`.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words in five-word windows that occur more than once in the text.

    A text fails the base rules if it has too few words or too many repeated words. It is kept if
    it passes them and its ``quality`` meets the threshold. Null and empty texts get all-zero
    metrics and fail. Duplicate rows get identical results, existing columns with the output names
    are overwritten, and empty input returns no rows.
    """
    scored_df = add_batch_columns(
        documents,
        lambda texts: [*_compute_quality_metrics(texts), model.probabilities(texts)],
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "quality double",
        text_bytes(),
    )
    base_failed = thresholds.fails_base(col("n_words"), col("n_repeat_words"))
    meets_threshold = col("quality") >= thresholds.min_probability
    return scored_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & meets_threshold}
    )


def _compute_quality_metrics(texts: list[bytes]) -> list:
    words = Words(texts)

    def count_matching_bytes(predicate) -> np.ndarray:
        flags = np.frombuffer(
            words.data.translate(bytes(map(predicate, range(256)))), np.uint8
        )
        return arrays.segment_sums(flags, words.text_starts, np.int64)

    return [
        words.counts,
        count_matching_bytes(lambda byte: byte != ord(" ") and not 0x80 <= byte < 0xC0),
        count_matching_bytes(SYMBOLS.__contains__),
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = arrays.window_starts(words.bounds, REPEAT_WINDOW)
    window_hashes = arrays.hash_ngrams(words.hashes(), REPEAT_WINDOW)
    window_hashes = (window_hashes + arrays.owners(words.bounds).view(np.uint64))[
        starts
    ]
    order = window_hashes.argsort()
    _, counts = arrays.runs(window_hashes[order])
    row, start = arrays.locate_positions(
        words.bounds, starts[order[(counts > 1).repeat(counts)]]
    )
    row, start, end = arrays.merge_spans(row, start, start + REPEAT_WINDOW)
    return np.bincount(row, end - start, len(words.counts)).astype(np.int64)


class NgramWeights(NamedTuple):
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, texts: list[bytes], is_good: np.ndarray) -> NgramWeights:
        """Fit a logistic regression with per-example AdaGrad updates and class-balanced sampling."""
        examples = [_compute_ngram_frequencies(text) for text in texts]
        weights = np.zeros(1 << _BUCKET_BITS)
        grad_sq_sums = np.full(1 << _BUCKET_BITS, 1e-5)
        bias, bias_grad_sq_sum = 0.0, 1.0
        sample_probs = np.where(is_good, 0.5 / is_good.sum(), 0.5 / (~is_good).sum())
        for idx in np.random.default_rng(0).choice(
            len(texts), _EPOCHS * len(texts), p=sample_probs
        ):
            buckets, values = examples[idx]
            error = (
                arrays.sigmoid((weights[buckets] * values).sum() + bias) - is_good[idx]
            )
            grad_sq_sums[buckets] += (error * values) ** 2
            weights[buckets] -= (
                _LEARNING_RATE * error * values / np.sqrt(grad_sq_sums[buckets])
            )
            bias_grad_sq_sum += error**2
            bias -= _LEARNING_RATE * error / np.sqrt(bias_grad_sq_sum)
        return cls(weights.astype(np.float32), float(bias))

    def margins(self, texts: list[bytes]) -> np.ndarray:
        return self.bias + sum(
            arrays.segment_sums(self.weights.take(buckets), bounds)
            / np.diff(bounds).clip(1)
            for buckets, bounds in _iter_ngram_buckets(texts)
        )


def _compute_ngram_frequencies(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature vector as bucket indices and summed relative frequencies."""
    buckets_by_type = [
        buckets[: bounds[-1]] for buckets, bounds in _iter_ngram_buckets([text])
    ]
    freqs = [
        np.full(len(buckets), 1 / max(len(buckets), 1)) for buckets in buckets_by_type
    ]
    indices, inverse = np.unique(np.concatenate(buckets_by_type), return_inverse=True)
    return indices.astype(np.int32), np.bincount(inverse, np.concatenate(freqs)).astype(
        np.float32
    )


def _iter_ngram_buckets(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram type, yield the hash bucket of every occurrence and the per-text offsets."""

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)

    words = Words(texts)
    hashes = words.hashes()
    yield to_buckets(hashes), words.bounds
    yield to_buckets(
        (words.preceding(hashes) + 1) * arrays.GOLDEN_RATIO_64 + hashes
    ), words.bounds

    # Left-pad each text with spaces so that trailing n-grams do not run into the next text.
    padding = " " * (max(_CHARACTER_GRAMS) - 1)
    padded_texts = [padding + text.decode(errors="replace") for text in texts]
    bounds = arrays.offsets([len(padded_text) for padded_text in padded_texts])
    code_points = np.frombuffer(
        "".join([*padded_texts, padding]).encode("utf-32-le"), "<u4"
    )
    ngram_hashes = np.zeros(bounds[-1], np.uint64)
    for length in range(1, max(_CHARACTER_GRAMS) + 1):
        ngram_hashes += code_points[length - 1 :][: bounds[-1]]
        ngram_hashes *= arrays.GOLDEN_RATIO_64
        if length in _CHARACTER_GRAMS:
            yield to_buckets(ngram_hashes), bounds
