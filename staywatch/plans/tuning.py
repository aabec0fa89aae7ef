"""Hyperparameter searches. None of them uses the final random forest's held-out test set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from staywatch.concurrency import side_by_side
from staywatch.models.families import Forest, boosted_trees
from staywatch.models.linear import standardised_logistic
from staywatch.models.search import (
    ESTIMATOR_TRIALS_TABLE,
    Grid,
    Search,
    forest_of,
    nearby,
    parameter_grid,
)
from staywatch.operators.running import with_row_number
from staywatch.plans.examples import IS_TRAIN, with_forest_split, load_examples
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.store import TableStore

# Search space: number of trees, minimum leaf size, split criterion and (non-fraud, fraud) weights.
FOREST_GRID = tuple(
    parameter_grid(
        trees=(100, 150, 200),
        min_leaf=(12, 15, 20, 25),
        criterion=("gini", "entropy", "log_loss"),
        weights=((689, 3360347), (1, 1000), (1, 10000)),
    )
)
# Percentage of the training set sampled for tuning.
TUNING_PERCENT = 30

_RESULT_COLUMNS = [
    "train_rows",
    "test_rows",
    "test_fraud",
    "tp",
    "fp",
    "precision",
    "recall",
]


def _create_search(
    spark: SparkSession, source: str, target: str | None, settings: Settings
) -> Search:
    train_df = with_forest_split(
        load_examples(spark, source, settings), settings
    ).filter(IS_TRAIN)
    return Search(train_df, TableStore.for_source(spark, source, target), settings.seed)


def trial_sort_exprs(settings: Settings) -> list[str]:
    """Return SQL sort keys: trials above ``min_recall`` by precision, then the rest by recall."""
    return [
        f"-IF(recall > {settings.min_recall!r}D, 1 + precision, recall)",
        "-coalesce(auc, 0)",
        *("max_depth", "min_leaf", "class_weight", "trees", "criterion"),
    ]


def build_challenger_grids(seed: int) -> dict[str, Grid]:
    """Build the hyperparameter grids for the two main challenger models."""
    boosting_factory = partial(boosted_trees, seed, rate=0.1)
    return {
        "boosted_trees": Grid(boosting_factory, {"depth": (3, 6), "rounds": (30, 60)}),
        "logistic_regression": Grid(
            standardised_logistic, {"penalty": (0.0005, 0.005, 0.05)}
        ),
    }


def forest_grid_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    grid: Sequence[Forest] = FOREST_GRID,
) -> DataFrame:
    """Evaluate each forest config (108 by default) on a sample, appending to ``forest_trials``."""
    search = _create_search(spark, source, target, settings)
    search.run(grid, TUNING_PERCENT)
    return search.trials().select(
        "trees", "min_leaf", "criterion", "class_weight", *_RESULT_COLUMNS, "f1"
    )


def forest_sample_size_sweep(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    config: Forest = Forest(),
    sample_percents: Sequence[int] = (10, 30, 40),
) -> DataFrame:
    """Evaluate one random forest config at each tuning sample size."""
    search = _create_search(spark, source, target, settings)
    side_by_side(spark, lambda percent: search.run([config], percent), sample_percents)
    return search.trials().select("keep_percent", *_RESULT_COLUMNS, "auc")


def estimator_grid_search(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    grids: Mapping[str, Grid] | None = None,
    sample_percents: Sequence[int] = (10, 30, 40),
) -> DataFrame:
    """Grid search each classifier at each sample size, appending to ``estimator_trials``.

    ``grids`` defaults to the boosted trees and logistic regression grids.
    """
    search = _create_search(spark, source, target, settings)
    grids = grids or build_challenger_grids(settings.seed)
    side_by_side(spark, partial(search.run_grids, grids), sample_percents)
    trials = search.trials(ESTIMATOR_TRIALS_TABLE)
    return trials.select(
        "keep_percent", "model", "settings", *_RESULT_COLUMNS, "auc", "f1"
    )


def forest_iterative_tuning(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    initial_config: Forest = Forest(trees=100),
    iterations: int = 3,
    top_k: int = 2,
) -> DataFrame:
    """Tune depth, leaf size and class weight by local search around the best stored trials.

    The step size shrinks with each iteration. Trials above the recall target rank first, by
    precision; the rest follow by recall. Every trial is returned with its ``iteration`` and final
    ``rank``.
    """
    search = _create_search(spark, source, target, settings)
    sort_exprs = trial_sort_exprs(settings)
    evaluated_configs, best_configs = set(), [initial_config]
    for iteration in range(1, iterations + 1):
        step_factor = 2 ** (1 / iteration)
        candidates = (
            config
            for best in best_configs
            for config in (best, *nearby(best, step_factor))
        )
        new_configs = [
            config
            for config in dict.fromkeys(candidates)
            if config not in evaluated_configs
        ]
        search.run(new_configs, TUNING_PERCENT, iteration)
        evaluated_configs.update(new_configs)
        best_configs = list(
            map(forest_of, search.trials().orderBy(*map(expr, sort_exprs)).take(top_k))
        )
    return with_row_number(search.trials(), [], sort_exprs, "rank").select(
        "rank",
        "iteration",
        "trees",
        "max_depth",
        "min_leaf",
        "class_weight",
        *_RESULT_COLUMNS,
        "auc",
    )
