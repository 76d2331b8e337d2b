"""Linear models over a small set of categorical and numeric features.

Categorical features are hashed, so model size is fixed regardless of cardinality, and null or
unseen values contribute nothing. Identical examples are aggregated into one weighted row before
fitting, so each solver iteration scans a small aggregate instead of every deal.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, lit, rint

from dealtally.operators.rows import union_by_name
from dealtally.runtime import snapshot

_HASHED_FEATURES = 2**14
_SOLVER = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 50, "tol": 1e-5}


@dataclass(frozen=True)
class Scorer:
    """A fitted model and the column expression that extracts its prediction."""

    model: PipelineModel
    output: Column

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction for each row as ``output_col``."""
        return self.model.transform(df).select(
            *df.columns, self.output.alias(output_col)
        )


def fit_probability(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    weight: str | None = None,
) -> Scorer:
    """Fit a logistic regression for the probability that the boolean ``label_col`` is true."""
    weighted_df = train_df.groupBy(
        *features, col(label_col).cast("double").alias("label")
    ).agg(F.sum(weight or lit(1)).cast("double").alias("weight"))
    # One featureless example per class keeps the fit well defined on small or single-class data.
    prior = _create_placeholder_examples(train_df, labels=[0.0, 1.0], weight=1.0)
    model = _fit_pipeline(
        LogisticRegression(**_SOLVER), union_by_name([weighted_df, prior]), features
    )
    return Scorer(model, vector_to_array(col("probability"))[1])


def fit_mean(train_df: DataFrame, features: Sequence[str], label: Column) -> Scorer:
    """Fit a least-squares regression for the mean of ``label``. Predicts 0 if there is no data."""
    weighted_df = train_df.groupBy(*features).agg(
        avg(label).alias("label"), count("*").cast("double").alias("weight")
    )
    prior = _create_placeholder_examples(train_df, labels=[0.0, 0.0], weight=1e-9)
    model = _fit_pipeline(
        LinearRegression(solver="l-bfgs", **_SOLVER),
        union_by_name([weighted_df, prior]),
        features,
    )
    return Scorer(model, col("prediction"))


def round_to_step(value: Column, step: float) -> Column:
    """Round a numeric feature to a multiple of ``step`` so more examples aggregate together."""
    return rint(value / step) * step


def _create_placeholder_examples(
    df: DataFrame, labels: list[float], weight: float
) -> DataFrame:
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    return one_row.select(
        explode(lit(labels)).alias("label"), lit(weight).alias("weight")
    )


def _fit_pipeline(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str]
) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_HASHED_FEATURES
    )
    # A deterministic row order makes floating-point sums, and therefore the model, reproducible.
    sorted_df = train_df.repartition(*features).sortWithinPartitions(*train_df.columns)
    return Pipeline(stages=[hasher, estimator]).fit(snapshot(sorted_df))
