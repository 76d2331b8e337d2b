"""Toxicity scoring by comparing Kneser-Ney language models of toxic and non-toxic text.

Both models interpolate bigrams, unigrams and word stems. They share one set of counts, with each
n-gram's count split proportionally between the classes. The observed proportion is used only to
the extent that document frequencies support a real difference. Otherwise it backs off from the
bigram to its last word, then to that word's stem, and finally to the corpus-wide class proportion.
Rare n-grams therefore contribute equally to both models and cannot outweigh the few informative
words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from dealtally.llm.arrays import GOLDEN_RATIO_64, owners, runs, segment_sums, sigmoid
from dealtally.llm.frames import add_batch_columns, text_bytes
from dealtally.llm.training import (
    CalibratedClassifier,
    fit_calibrated,
    draw_training_sample,
)
from dealtally.llm.words import ALPHANUMERIC, Words

THRESHOLD = 0.7
_DISCOUNT = 0.75
_STEM_BYTES = 6
# Base probabilities of an unseen stem and of a suffix given its stem.
_STEM_CHANCE, _ENDING_CHANCE = 1e-7, 1e-2
# Prior odds that an n-gram's usage differs between the two classes.
_PRIOR_ODDS_OF_DIFFERENCE = 1e-3


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_bytes: int = 12_000_000,
) -> CalibratedClassifier:
    """Train a toxicity classifier on ``labels``, which has ``doc_id`` and a 0/1 ``label`` column.

    Uses at most ``sample_bytes`` of labelled text, which also bounds the model size. Null labels
    are skipped. If either class has fewer than two texts, the model returns a constant score.
    """
    return fit_calibrated(
        ClassModels.fit, draw_training_sample(documents, labels, label, sample_bytes)
    )


def score_toxicity(
    documents: DataFrame, model: CalibratedClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``toxicity`` probability and an ``is_toxic`` flag for scores >= ``threshold``.

    The score depends only on the full text, so duplicate rows get the same score. Null or empty
    texts are equally likely under both models and get the score for a zero margin. Existing output
    columns are overwritten. Empty input returns no rows.
    """

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        probabilities = model.probabilities(texts)
        return [probabilities, probabilities >= threshold]

    return add_batch_columns(
        documents, score_batch, "toxicity double, is_toxic boolean", text_bytes()
    )


class _TokenHashes(NamedTuple):
    """Hashes of the stem, word, preceding word and bigram for each token in a batch."""

    stem: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    bounds: np.ndarray


def _hash_tokens(texts: list[bytes]) -> _TokenHashes:
    words = Words(texts, ALPHANUMERIC)
    stem_hashes = words.hashes(_STEM_BYTES)
    word_hashes = words.hashes()
    context_hashes = words.preceding(word_hashes)
    return _TokenHashes(
        stem_hashes,
        word_hashes,
        context_hashes,
        context_hashes * GOLDEN_RATIO_64 + word_hashes,
        words.bounds,
    )


class _ClassLookupTable:
    """Lookup from a hash to its (non-toxic, toxic) values, with a default for unseen hashes."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float) -> None:
        self._index = pd.Index(hashes)
        self._values = np.vstack([values, [default, default]]).astype(np.float32)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values.take(self._index.get_indexer(hashes), axis=0)


class ClassModels(NamedTuple):
    """Per-class discounted probabilities and backoff weights for each n-gram order."""

    stems: _ClassLookupTable
    stem_backoff: np.ndarray
    words: _ClassLookupTable
    word_backoff: np.ndarray
    pairs: _ClassLookupTable
    pair_backoff: _ClassLookupTable

    @classmethod
    def fit(cls, texts: list[bytes], is_toxic: np.ndarray) -> ClassModels:
        stem_hashes, word_hashes, context_hashes, bigram_hashes, bounds = _hash_tokens(
            texts
        )
        doc_indices = owners(bounds).astype(np.int32)
        stems = _NgramStats(stem_hashes, doc_indices, is_toxic, None)
        words = _NgramStats(word_hashes, doc_indices, is_toxic, stems)
        del stem_hashes, word_hashes
        bigrams = _NgramStats(bigram_hashes, doc_indices, is_toxic, words)
        context_ids, unique_contexts = pd.factorize(context_hashes[bigrams.example])
        del context_hashes, bigram_hashes

        # Lower orders use continuation counts: how many distinct n-grams back off to each entry.
        stem_probs, stem_backoff = _compute_discounted_probabilities(
            np.bincount(words.shorter), stems.share, _DISCOUNT
        )
        word_probs, word_backoff = _compute_discounted_probabilities(
            np.bincount(bigrams.shorter), words.share, _DISCOUNT
        )
        # Singleton bigrams are fully discounted, so they do not need to be stored.
        counts = np.bincount(bigrams.of_token)
        discounts = np.where(counts > 1, _DISCOUNT, 1.0)
        keep_mask = counts > 1
        bigram_probs, bigram_backoff = _compute_discounted_probabilities(
            counts, bigrams.share, discounts, context_ids, len(unique_contexts)
        )
        return cls(
            _ClassLookupTable(stems.hashes, stem_probs, 0),
            stem_backoff,
            _ClassLookupTable(words.hashes, word_probs, 0),
            word_backoff,
            _ClassLookupTable(bigrams.hashes[keep_mask], bigram_probs[keep_mask], 0),
            _ClassLookupTable(unique_contexts, bigram_backoff, 1),
        )

    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's toxic minus non-toxic log-likelihood, averaged over its words."""
        tokens = _hash_tokens(texts)
        probs = self.stems[tokens.stem] + self.stem_backoff * _STEM_CHANCE
        probs = self.words[tokens.word] + self.word_backoff * _ENDING_CHANCE * probs
        probs = self.pairs[tokens.pair] + self.pair_backoff[tokens.context] * probs
        nontoxic_log_prob, toxic_log_prob = (
            segment_sums(np.log(column), tokens.bounds) for column in probs.T
        )
        return (toxic_log_prob - nontoxic_log_prob) / np.maximum(
            np.diff(tokens.bounds), 1
        )


class _NgramStats:
    """Distinct n-grams of one order and the smoothed toxic proportion (``share``) of each."""

    def __init__(
        self,
        hashes: np.ndarray,
        doc_indices: np.ndarray,
        is_toxic: np.ndarray,
        lower_order: _NgramStats | None,
    ) -> None:
        # A stable sort groups tokens by n-gram and preserves document order within each group.
        order = hashes.argsort(kind="stable").astype(np.int32)
        run_starts, run_lengths = runs(hashes[order])
        self.example = order[run_starts]
        self.hashes = hashes[self.example]
        self.of_token = np.empty_like(order)
        self.of_token[order] = np.arange(len(run_starts), dtype=np.int32).repeat(
            run_lengths
        )

        sorted_doc_indices = doc_indices[order]
        is_first_in_doc = sorted_doc_indices != np.roll(sorted_doc_indices, 1)
        is_first_in_doc[run_starts] = True
        doc_freq, toxic_doc_freq = (
            np.add.reduceat(mask, run_starts, dtype=np.int32)
            for mask in (
                is_first_in_doc,
                is_first_in_doc & is_toxic[sorted_doc_indices],
            )
        )
        if lower_order is None:
            expected = np.full(
                len(run_starts), (toxic_doc_freq.sum() + 1) / (doc_freq.sum() + 2)
            )
        else:
            self.shorter = lower_order.of_token[self.example]
            expected = lower_order.share[self.shorter]
        # Process in chunks because the shrinkage step allocates many temporary arrays.
        chunks = (
            np.array_split(values, 16)
            for values in (toxic_doc_freq, doc_freq, expected)
        )
        self.share = np.concatenate(list(map(_shrink_proportion, *chunks)))


def _shrink_proportion(
    successes: np.ndarray, trials: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Shrink the observed proportion towards ``expected`` using Bayesian model averaging."""
    log_factorial = np.log(np.arange(trials.max(initial=0) + 2).clip(1)).cumsum()
    alt_log_evidence = (
        log_factorial[successes]
        + log_factorial[trials - successes]
        - log_factorial[trials + 1]
    )
    null_log_evidence = successes * np.log(expected) + (trials - successes) * np.log1p(
        -expected
    )
    alt_posterior = sigmoid(
        alt_log_evidence - null_log_evidence + np.log(_PRIOR_ODDS_OF_DIFFERENCE)
    )
    return (
        alt_posterior * (successes + expected) / (trials + 1)
        + (1 - alt_posterior) * expected
    )


def _compute_discounted_probabilities(
    counts: np.ndarray,
    toxic_share: np.ndarray,
    discounts: np.ndarray | float,
    context_ids: np.ndarray | int = 0,
    context_count: int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return discounted n-gram probabilities and context backoff weights for each class."""
    context_ids = np.broadcast_to(context_ids, counts.shape)
    probs, backoff_weights = [], []
    for share in (1 - toxic_share, toxic_share):
        totals = np.bincount(context_ids, share * counts, context_count)
        probs.append(share * (counts - discounts) / totals[context_ids])
        backoff_weights.append(1 - np.bincount(context_ids, probs[-1], context_count))
    return np.stack(probs, axis=1), np.stack(backoff_weights, axis=1).astype(np.float32)
