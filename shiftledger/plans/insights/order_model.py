"""A generalized linear model with per-group effects for high-cardinality columns, such as client.

The number of clients grows with the data, so they can't be one-hot encoded in an in-memory model.
Their effects are stored as tables instead, fitted by aggregation and applied by joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shiftledger.sources import JobRun, materialize


@dataclass(frozen=True)
class RegressionFamily:
    """A GLM family: its linear predictor, and SQL expressions for the label's mean and variance."""

    estimator: type[Estimator]
    model: type[Model]
    score: Callable[[], Column]
    mean: str
    variance: str


LINEAR = RegressionFamily(
    LinearRegression, LinearRegressionModel, lambda: col("prediction"), "score", "1"
)
LOGISTIC = RegressionFamily(
    LogisticRegression,
    LogisticRegressionModel,
    score=lambda: vector_to_array(col("rawPrediction"))[1],
    mean="1 / (1 + exp(-score))",
    variance="expected * (1 - expected)",
)


@dataclass(frozen=True)
class ModelSpec:
    """A model specification. `label` and `features` are SQL expressions.

    `group_priors` maps each grouping column to the prior weight that shrinks its effects towards
    zero: a group with little data stays near the global estimate, and an unseen one falls back to it.
    """

    family: RegressionFamily
    label: str
    features: tuple[str, ...]
    group_priors: Mapping[str, float]


class OrderModel:
    """A model persisted in the `model` folder of a run's output."""

    def __init__(self, run: JobRun, spec: ModelSpec) -> None:
        self._run = run
        self._spec = spec
        self._regression_path = run.path("model/regression")

    def fit_and_save(self, df: DataFrame) -> None:
        """Fit and save the regression, then each group's effects by one Newton step on residuals."""
        spec = self._spec
        labelled = self._with_features(df).withColumn(
            "label", expr(f"double({spec.label})")
        )
        train_df = materialize(labelled.select("features", "label", *spec.group_priors))
        num_examples = train_df.count()
        if num_examples == 0:
            raise ValueError("There are no earlier orders to learn from.")
        # Regularization has the weight of one example, so it matters only for small training sets.
        regression = spec.family.estimator(regParam=1 / num_examples).fit(train_df)
        if not self._run.is_written("model/regression/data"):
            regression.write().overwrite().save(self._regression_path)

        scored = self._with_score(train_df)
        for group_column, prior in spec.group_priors.items():
            newton_step = expr(
                f"sum(label - expected) / (sum({spec.family.variance}) + {prior})"
            )
            effects = (
                self._with_expected(scored)
                .groupBy(group_column)
                .agg(newton_step.alias("effect"))
            )
            saved_effects = self._run.write(f"model/effects/{group_column}", effects)
            scored = _add_group_effects(scored, saved_effects, group_column)

    def load_and_predict(self, df: DataFrame) -> DataFrame:
        """Add `expected`, the saved model's prediction of each row's label."""
        scored = self._with_score(self._with_features(df))
        for group_column in self._spec.group_priors:
            effects = self._run.spark.read.parquet(
                self._run.path(f"model/effects/{group_column}")
            )
            scored = _add_group_effects(scored, effects, group_column)
        return self._with_expected(scored).select(*df.columns, "expected")

    def _with_features(self, df: DataFrame) -> DataFrame:
        features_sql = ", ".join(
            f"double({feature})" for feature in self._spec.features
        )
        return df.withColumn(
            "features", array_to_vector(expr(f"array({features_sql})"))
        )

    def _with_score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the linear predictor of the saved regression model.

        The model is reloaded because a freshly fitted one references the session in its training
        summary, so it can't always be serialized for tasks.
        """
        family = self._spec.family
        regression = family.model.load(self._regression_path)
        return regression.transform(df).withColumn("score", family.score())

    def _with_expected(self, scored: DataFrame) -> DataFrame:
        return scored.withColumn("expected", expr(self._spec.family.mean))


def _add_group_effects(
    scored: DataFrame, effects: DataFrame, group_column: str
) -> DataFrame:
    joined = scored.join(effects, group_column, "left")
    return joined.withColumn("score", expr("score + coalesce(effect, 0)")).drop(
        "effect"
    )
