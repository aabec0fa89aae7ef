"""Supported model families and their hyperparameters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from staywatch.models.fitting import Classifier, fit

# Maps split criteria to MLlib impurity names. Minimising log loss is the same as minimising entropy.
IMPURITIES = {"gini": "gini", "entropy": "entropy", "log_loss": "entropy"}


class _LazyForestModel(RandomForestClassificationModel):
    @property
    def trees(self):
        """Fetch the trees lazily. With a cached property, PySpark would fetch them for every new
        model, at about 90 JVM calls per tree."""
        return super().trees


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> _LazyForestModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class Forest:
    """Random forest hyperparameters. The defaults match the production model."""

    trees: int = 200
    max_depth: int = 10
    min_leaf: int = 12
    criterion: str = "gini"
    # Class weights as (non-fraud, fraud).
    weights: tuple[int, int] = (1, 1000)

    def estimator(self, seed: int) -> RandomForestClassifier:
        return _LazyForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf,
            impurity=IMPURITIES[self.criterion],
            featureSubsetStrategy="sqrt",
            maxBins=64,
            # Cache each row's node IDs to avoid sending the trees to executors at every level.
            cacheNodeIds=True,
            checkpointInterval=-1,
            seed=seed,
        )

    def fit(self, examples: DataFrame, seed: int) -> Classifier:
        return fit(self.estimator(seed), examples, self.weights)


def boosted_trees(
    seed: int, rounds: int = 30, depth: int = 4, rate: float = 0.2
) -> GBTClassifier:
    """Build a GBT estimator. Trees are few and shallow, as each level takes a pass over the data."""
    return GBTClassifier(
        maxIter=rounds, maxDepth=depth, stepSize=rate, minInstancesPerNode=12, seed=seed
    )


def build_model_families(seed: int) -> dict[str, Estimator | None]:
    """Return each family's production estimator. None is a baseline that never predicts fraud."""
    return {
        "logistic_regression": LogisticRegression(
            maxIter=500, regParam=0.001, tol=1e-4
        ),
        "decision_tree": DecisionTreeClassifier(
            maxDepth=8, minInstancesPerNode=12, seed=seed
        ),
        "random_forest": Forest().estimator(seed),
        "boosted_trees": boosted_trees(seed),
        "linear_svm": LinearSVC(maxIter=500, regParam=0.01, tol=1e-4),
        "naive_bayes": NaiveBayes(modelType="gaussian"),
        "baseline": None,
    }
