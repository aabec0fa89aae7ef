"""Training and scoring for MLlib classifiers.

Training examples have the ``KEY`` columns, a boolean ``LABEL`` and a ``FEATURES`` array of
doubles. Only the label and features are passed to a model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, atan, col, expr, lit, posexplode, when

from staywatch.models.ensembles import Ensemble, SharedForestTrainer, fit_boosted_trees
from staywatch.models.trees import NO_SPLIT, TreeParams
from staywatch.operators.encoding import class_weight
from staywatch.operators.oversampling import smote
from staywatch.operators.sampling import random_hash_sql

KEY = ["booking_ref", "copy"]
LABEL = "is_fraud"
FEATURES = "features"
# The features as an MLlib vector. This is the input column of a pipeline's first stage.
VECTOR = "_vector"
CLASS_NAMES = ("No Fraud", "Fraud")

MAX_PARTITION_ROWS = 200_000
# Forest training caches about 18 bytes per row per tree. These limit rows * trees for one batch
# of trees, and per core across all concurrent fits.
MAX_BATCH_TREE_ROWS = 200_000_000
TREE_ROWS_PER_CORE = 40_000_000
# Each batch bins the rows again, so it needs this many trees to amortise the cost.
MIN_BATCH_TREES = 10
# Row count at which tree training becomes blockwise. MLlib processes rows one at a time, per tree.
MIN_BLOCKWISE_ROWS = 75_000
# Params that blockwise training supports or can ignore. Setting any other falls back to MLlib.
_BLOCKWISE_SETTINGS = {
    *(
        "maxDepth",
        "maxBins",
        "minInstancesPerNode",
        "impurity",
        "featureSubsetStrategy",
        "seed",
    ),
    *(
        "numTrees",
        "bootstrap",
        "maxIter",
        "stepSize",
        "cacheNodeIds",
        "checkpointInterval",
    ),
}


@dataclass(frozen=True)
class Classifier:
    """A fitted model, or a constant score if the training data had only one class."""

    model: Model | Ensemble | None = None
    constant: float = 0.0

    def score(self, rows: DataFrame, name: str = "score") -> DataFrame:
        """Add a fraud score from 0 to 1. Scores above 0.5 mean fraud is the more likely class."""
        if self.model is None:
            return rows.withColumn(name, lit(self.constant))
        if isinstance(self.model, Ensemble):
            return rows.withColumn(
                name, self.model.probability(rows.sparkSession, FEATURES)
            )
        if batches := _forest_batches(self.model):
            tree_counts = {
                f"_votes{i}": batch.getNumTrees for i, batch in enumerate(batches)
            }
            for column, batch in zip(tree_counts, batches):
                rows = Classifier(batch).score(rows, column)
            weighted_sum = " + ".join(
                f"{column} * {count}" for column, count in tree_counts.items()
            )
            return rows.withColumn(
                name, expr(f"({weighted_sum}) / {sum(tree_counts.values())}")
            ).drop(*tree_counts)
        scored_df = self.model.transform(
            rows.withColumn(VECTOR, array_to_vector(FEATURES))
        )
        if "probability" in scored_df.columns:
            score = vector_to_array("probability")[1]
        else:
            margin = vector_to_array("rawPrediction")[1]
            score = 0.5 + atan(margin) / math.pi
        return scored_df.withColumn(name, score).drop(
            *set(scored_df.columns) - set(rows.columns)
        )


def _forest_batches(model: Model) -> list[RandomForestClassificationModel]:
    """Return the sub-forests of a forest trained in batches, or an empty list for other models."""
    stages = model.stages if isinstance(model, PipelineModel) else []
    is_forest = all(
        isinstance(stage, RandomForestClassificationModel) for stage in stages
    )
    return stages if is_forest else []


def tree_batches(rows: int, trees: int) -> list[int]:
    """Return near-equal batch sizes for a forest's trees. Each batch trains on all rows."""
    num_batches = max(
        min(math.ceil(rows * trees / MAX_BATCH_TREE_ROWS), trees // MIN_BATCH_TREES), 1
    )
    return [(trees + i) // num_batches for i in range(num_batches)]


def max_concurrent_fits(spark: SparkSession, rows: int, trees: int, most: int) -> int:
    """Return how many fits of this size can run concurrently, from 1 to ``most``.

    One large fit saturates the cores, and several would evict each other's cached rows to disk.
    """
    cache_budget = spark.sparkContext.defaultParallelism * TREE_ROWS_PER_CORE
    cache_per_fit = rows * max(tree_batches(rows, trees))
    return max(min(cache_budget // max(cache_per_fit, 1), most), 1)


def count_cached_trees(estimator: Estimator | None, rows: int) -> int:
    """Return the number of trees for which each row is cached in a fit of at least ``rows`` rows.

    Only MLlib forests cache rows per tree. Other fits cache at most about as much as a small forest.
    """
    is_blockwise = rows >= MIN_BLOCKWISE_ROWS and _supports_blockwise_fit(estimator)
    if isinstance(estimator, RandomForestClassifier) and not is_blockwise:
        return estimator.getNumTrees()
    return MIN_BATCH_TREES


def _fit_forest_in_batches(
    forest: RandomForestClassifier, vectors_df: DataFrame, rows: int
) -> Model:
    """Fit a forest in batches. Its trees are independent, so the batches vote as one forest."""
    seed, batches = forest.getSeed(), []
    for num_trees in tree_batches(rows, forest.getNumTrees()):
        batches.append(
            forest.copy().setNumTrees(num_trees).setSeed(seed).fit(vectors_df)
        )
        seed += num_trees
    return PipelineModel(batches) if len(batches) > 1 else batches[0]


def _supports_blockwise_fit(estimator: Estimator) -> bool:
    return (
        isinstance(estimator, RandomForestClassifier | GBTClassifier)
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _BLOCKWISE_SETTINGS
        and estimator.getFeatureSubsetStrategy() in ("auto", "sqrt", "all")
        and estimator.getImpurity() in estimator.supportedImpurities
        and 1 < estimator.getMaxBins() <= NO_SPLIT
        and min(estimator.getMaxDepth(), estimator.getMinInstancesPerNode()) > 0
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data reused across fits. The first MLlib fit partitions and caches ``vectors``."""

    examples: DataFrame
    vectors: DataFrame
    size: int
    positives: int
    width: int
    groves: dict[tuple, SharedForestTrainer]

    def fit(
        self, estimator: Estimator | None, weights: tuple[int, int] | None = None
    ) -> Classifier:
        """Fit a copy of the estimator, optionally with (non-fraud, fraud) class weights.

        If ``estimator`` is None, return a classifier that never predicts fraud.
        """
        if estimator is None:
            return Classifier()
        if self.positives in (0, self.size):
            return Classifier(constant=float(self.positives > 0))
        if self.size >= MIN_BLOCKWISE_ROWS and _supports_blockwise_fit(estimator):
            return Classifier(self._fit_blockwise(estimator, weights or (1, 1)))
        estimator = estimator.copy()
        vectors_df = self.vectors
        is_pipeline = isinstance(estimator, Pipeline)
        learner = (
            estimator.getStages()[-1]
            if is_pipeline
            else estimator.setFeaturesCol(VECTOR)
        )
        if weights:
            vectors_df = vectors_df.withColumn("weight", class_weight(LABEL, weights))
            learner.setWeightCol("weight")
        if isinstance(estimator, RandomForestClassifier):
            return Classifier(_fit_forest_in_batches(estimator, vectors_df, self.size))
        return Classifier(estimator.fit(vectors_df))

    def fit_balanced(self, estimator: Estimator) -> Classifier:
        """Fit with balanced class weights, so both classes have the same total weight."""
        return self.fit(estimator, (self.positives, self.size - self.positives))

    def _fit_blockwise(
        self,
        estimator: RandomForestClassifier | GBTClassifier,
        weights: tuple[int, int],
    ) -> Ensemble:
        is_forest = isinstance(estimator, RandomForestClassifier)
        subset_strategy = estimator.getFeatureSubsetStrategy()
        if subset_strategy == "auto" and is_forest and estimator.getNumTrees() > 1:
            subset_strategy = "sqrt"
        params = TreeParams(
            width=self.width,
            tried=(
                math.ceil(math.sqrt(self.width))
                if subset_strategy == "sqrt"
                else self.width
            ),
            bins=estimator.getMaxBins(),
            max_depth=estimator.getMaxDepth(),
            min_leaf=estimator.getMinInstancesPerNode(),
            impurity=estimator.getImpurity(),
            weights=weights,
            seed=estimator.getSeed() % 2**63,
        )
        draw_sql = random_hash_sql(KEY, "bootstrap", params.seed)
        train_df = self.examples.selectExpr(
            FEATURES, f"{LABEL} AS label", f"{draw_sql} AS draw"
        )
        if is_forest:
            num_trees = estimator.getNumTrees()
            bootstrap = estimator.getBootstrap()
            cache_key = (
                params._replace(max_depth=0, weights=tuple(weights)),
                num_trees,
                bootstrap,
            )
            trainer = self.groves.setdefault(
                cache_key, SharedForestTrainer(num_trees, bootstrap)
            )
            return trainer.forest(train_df, self.size, params)
        return fit_boosted_trees(
            train_df, self.size, params, estimator.getMaxIter(), estimator.getStepSize()
        )


@contextmanager
def training_set(
    examples: DataFrame,
    concurrent_fits: int = 1,
    groves: dict[tuple, SharedForestTrainer] | None = None,
) -> Iterator[TrainingSet]:
    """Cache the examples, partitioned and sorted deterministically from their keys and row count.

    MLlib's bootstrap sampling depends on a row's position in its partition. A deterministic layout
    therefore gives the same model for any input order, and the same rows after an executor is lost.
    Training sets of the same examples may share ``groves``, which caches the trees of large forests.
    """
    num_rows, num_positives, num_features = examples.selectExpr(
        "count(*)", f"count_if({LABEL})", f"coalesce(max(size({FEATURES})), 0)"
    ).first()
    # Every partition sends its own statistics at each training step. Scaling the partition count
    # with the square root of the row count balances that overhead against row processing.
    target_partitions = round(math.sqrt(num_rows) / (24 * concurrent_fits))
    num_partitions = max(target_partitions, num_rows // MAX_PARTITION_ROWS + 1)
    # Declaring the feature and class counts in metadata saves MLlib a pass over the data for each.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    vectors_df = (
        examples.repartition(num_partitions, *KEY)
        .sortWithinPartitions(expr(random_hash_sql(KEY, "layout", 0)), *KEY)
        .select(
            LABEL,
            expr(f"DOUBLE({LABEL})").alias("label", metadata=label_metadata),
            array_to_vector(FEATURES).alias(
                VECTOR, metadata={"ml_attr": {"num_attrs": num_features}}
            ),
        )
        .persist()
    )
    groves = {} if groves is None else groves
    try:
        yield TrainingSet(
            examples, vectors_df, num_rows, num_positives, num_features, groves
        )
    finally:
        vectors_df.unpersist()


def fit(
    estimator: Estimator | None,
    examples: DataFrame,
    weights: tuple[int, int] | None = None,
) -> Classifier:
    """Fit a single estimator to the examples."""
    with training_set(examples) as train_set:
        return train_set.fit(estimator, weights)


def with_synthetic_fraud(examples: DataFrame, synthetic_df: DataFrame) -> DataFrame:
    """Union the examples with their oversampled rows, which get negative ``copy`` numbers."""
    synthetic_examples = synthetic_df.selectExpr(
        "base AS booking_ref", "-synthetic_id AS copy", f"true AS {LABEL}", FEATURES
    )
    return examples.select(*synthetic_examples.columns).unionByName(synthetic_examples)


def oversample_fraud(examples: DataFrame, seed: int) -> DataFrame:
    """Balance the classes by adding synthetic fraud examples with SMOTE."""
    return with_synthetic_fraud(
        examples, smote(examples, "booking_ref", LABEL, FEATURES, seed)
    )


def ablate_features(
    rows: DataFrame, train_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Return each row once per ``feature``, with that feature replaced by its training mean."""
    means = train_df.selectExpr(
        *(f"avg({FEATURES}[{i}])" for i in range(len(names)))
    ).first()
    # Build one expression per element, since Spark has no codegen for lambda functions.
    ablated_features = [
        when(col("place") == i, mean or 0.0).otherwise(col(FEATURES)[i])
        for i, mean in enumerate(means)
    ]
    exploded_df = rows.select(
        "*", posexplode(lit(list(names))).alias("place", "feature")
    )
    return exploded_df.withColumn(FEATURES, array(ablated_features)).drop("place")
