"""Shared classifier utilities: bounded sampling of labelled texts and probability calibration."""

from __future__ import annotations

from collections.abc import Callable
from itertools import compress
from typing import NamedTuple, Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, length, lit, xxhash64

from dealtally.llm.arrays import sigmoid
from dealtally.llm.frames import stage, text_bytes
from dealtally.runtime import release_snapshots

MAX_CLASSES = 1_000
# Minimum bytes each text counts against the sample budget, which also bounds the row count.
_MIN_TEXT_COST_BYTES = 64
_FOLDS = 3


class TrainingSample(NamedTuple):
    """Sampled texts. ``labels`` index the sorted ``classes``; ``weights`` restore class priors."""

    texts: list[bytes]
    labels: np.ndarray
    weights: np.ndarray
    classes: list

    def where(self, mask: np.ndarray) -> TrainingSample:
        texts = list(compress(self.texts, mask))
        return TrainingSample(
            texts, self.labels[mask], self.weights[mask], self.classes
        )


def draw_training_sample(
    documents: DataFrame, labels: DataFrame, label_col: str, max_bytes: int
) -> TrainingSample:
    """Sample at most ``max_bytes`` of text, stratified by ``label_col`` with equal class budgets.

    Sampling is by text hash, so it is independent of IDs and partitioning, and identical texts with
    the same label are deduplicated. Empty texts and rows with a null ID or label are skipped. Each
    text is truncated to one sixteenth of its class's budget.
    """
    texts_df = documents.select("doc_id", text_bytes())
    texts_df = texts_df.withColumn("draw", xxhash64("text"))
    valid_labels_df = (
        labels.select("doc_id", col(label_col).alias("label")).dropna().distinct()
    )
    sizes_df = texts_df.select("doc_id", "draw", length("text").alias("size")).where(
        "size > 0"
    )
    cost_bytes = greatest("size", lit(_MIN_TEXT_COST_BYTES)).alias("size")
    candidates_df = stage(
        sizes_df.join(valid_labels_df, "doc_id")
        .select("label", "draw", cost_bytes)
        .distinct()
    )

    rows_per_class = dict(
        candidates_df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(rows_per_class) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} values")
    sampled_df = _draw(candidates_df, max_bytes // max(len(rows_per_class), 1))
    sample = (
        texts_df.join(broadcast(sampled_df), "draw")
        .select("draw", "label", col("text").substr(lit(1), col("size")).alias("text"))
        .distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("label", "ascending")])
    )
    release_snapshots(candidates_df)

    classes, class_indices, sample_counts = np.unique(
        sample["label"].to_pylist(), return_inverse=True, return_counts=True
    )
    weights = (
        np.array([rows_per_class[name] for name in classes.tolist()]) / sample_counts
    )
    return TrainingSample(
        sample["text"].to_pylist(),
        class_indices,
        weights[class_indices],
        classes.tolist(),
    )


def _draw(candidates_df: DataFrame, budget_bytes: int) -> DataFrame:
    """Select texts in hash order, up to ``budget_bytes`` per class."""
    candidates_df = candidates_df.withColumn(
        "size", least("size", lit(max(budget_bytes // 16, _MIN_TEXT_COST_BYTES)))
    )
    totals_df = candidates_df.groupBy("label").agg(F.sum("size").alias("total"))
    # Downsample to about twice the budget first so the rows can be collected to the driver.
    within_hash_cutoff = (col("draw") / 2.0**64 + 0.5) * col(
        "total"
    ) <= 2 * budget_bytes
    downsampled_df = (
        candidates_df.join(broadcast(totals_df), "label")
        .where(within_hash_cutoff)
        .drop("total")
    )
    sorted_table = downsampled_df.toArrow().sort_by("draw")
    cumulative_bytes = (
        sorted_table.to_pandas().groupby("label")["size"].cumsum().to_numpy()
    )
    return candidates_df.sparkSession.createDataFrame(
        sorted_table.filter(cumulative_bytes <= budget_bytes), downsampled_df.schema
    )


class Scorer(Protocol):
    def margins(self, texts: list[bytes]) -> np.ndarray:
        """Return a raw score per text; higher values mean label 1 is more likely."""


class CalibratedClassifier(NamedTuple):
    """A scorer with Platt scaling parameters that convert its margins to probabilities."""

    scorer: Scorer | None
    slope: float
    intercept: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        margins = (
            np.zeros(len(texts)) if self.scorer is None else self.scorer.margins(texts)
        )
        return sigmoid(self.slope * margins + self.intercept)


def fit_calibrated(
    fit_scorer: Callable[[list[bytes], np.ndarray], Scorer], sample: TrainingSample
) -> CalibratedClassifier:
    """Fit a scorer on a sample with 0/1 labels and calibrate it on out-of-fold margins.

    If either class has fewer than two texts, there is too little data to fit. The classifier then
    always predicts the smoothed positive rate, which is 0.5 for an empty sample.
    """
    if not set(sample.classes) <= {0, 1}:
        raise ValueError(f"labels must be 0 or 1, not {sample.classes}")
    is_positive = np.array(sample.classes, bool)[sample.labels]
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    if min(n_positive, n_negative) < 2:
        return CalibratedClassifier(
            None, 0.0, float(np.log((n_positive + 1) / (n_negative + 1)))
        )

    folds = (
        np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum()) % _FOLDS
    )
    margins = np.zeros(len(is_positive))
    for holdout_mask in (folds == fold for fold in np.unique(folds)):
        scorer = fit_scorer(
            sample.where(~holdout_mask).texts, is_positive[~holdout_mask]
        )
        margins[holdout_mask] = scorer.margins(sample.where(holdout_mask).texts)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    slope, intercept = _fit_platt_scaling(margins, targets, sample.weights)
    return CalibratedClassifier(fit_scorer(sample.texts, is_positive), slope, intercept)


def _fit_platt_scaling(
    margins: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Fit a weighted univariate logistic regression using Newton's method with step halving."""
    design_matrix = np.stack([margins, np.ones(len(margins))], axis=1)

    def loss(coefs: np.ndarray) -> float:
        logits = design_matrix @ coefs
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (design_matrix.T * (weights * probs * (1 - probs))) @ design_matrix
        gradient = design_matrix.T @ (weights * (probs - targets))
        step = np.linalg.solve(hessian + 1e-9 * np.eye(2), gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        coefs -= step
    return float(coefs[0]), float(coefs[1])
