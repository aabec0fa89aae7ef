"""Train, evaluate and apply the class-weighted random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from staywatch.models.families import Forest
from staywatch.models.fitting import CLASS_NAMES, LABEL, ablate_features
from staywatch.models.registry import StoredModel
from staywatch.operators.curves import (
    counts_by_threshold,
    evaluate,
    operating_points,
    with_precision_recall,
)
from staywatch.operators.encoding import one_hot
from staywatch.operators.frames import cells, spread, union_all, fill_missing_groups
from staywatch.operators.metrics import class_report_sql, compute_confusion_counts
from staywatch.operators.ranking import rank_by
from staywatch.operators.running import with_row_number
from staywatch.plans.examples import (
    IS_TEST,
    IS_TRAIN,
    with_forest_split,
    is_recent_sql,
    load_examples,
    to_stored_model,
)
from staywatch.plans.tables import MODEL_FEATURES, build_features_after_period
from staywatch.settings import DEFAULT_SETTINGS, Settings
from staywatch.sources.files import Location
from staywatch.sources.readers import Sources, source_path
from staywatch.sources.store import TableStore
from staywatch.sources.workspace import staged

FOREST_MODEL = "forest_model"


def score_holdout(
    examples_df: DataFrame, settings: Settings, forest: Forest
) -> DataFrame:
    """Fit the forest on the training split, and score both the training and test splits."""
    split_df = with_forest_split(examples_df, settings)
    classifier = forest.fit(split_df.filter(IS_TRAIN), settings.seed)
    return classifier.score(spread(split_df)).selectExpr(
        "booking_ref", LABEL, "split", "score"
    )


def build_holdout_report(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Build a classification report per split, at its 'tuned' threshold and the 'default' of 0.5."""
    tuned_thresholds = {
        "train": settings.train_threshold,
        "test": settings.alert_threshold,
    }
    return union_all(
        compute_confusion_counts(
            scored_df.filter(f"split = '{split}'"), LABEL, "score", [threshold, 0.5]
        )
        .selectExpr("place", "threshold", f"inline({class_report_sql(CLASS_NAMES)})")
        .selectExpr(
            f"'{split}' AS split",
            "array('tuned', 'default')[place] AS decision",
            "label",
            "* EXCEPT (place, label)",
        )
        for split, threshold in tuned_thresholds.items()
    )


def find_qualifying_thresholds(scored_df: DataFrame, settings: Settings) -> DataFrame:
    """Return training thresholds that meet the recall and precision targets, with counts per split."""
    conditions = {
        "train_tp": f"{IS_TRAIN} AND {LABEL}",
        "train_fp": f"{IS_TRAIN} AND NOT {LABEL}",
        "test_tp": f"{IS_TEST} AND {LABEL}",
        "test_fp": f"{IS_TEST} AND NOT {LABEL}",
    }
    counts_df = counts_by_threshold(scored_df, "score", conditions).filter(
        "train_tp_at + train_fp_at > 0"
    )
    curve_df = with_precision_recall(counts_df, "train_tp", "train_fp")
    return operating_points(
        curve_df, settings.min_recall, settings.min_precision
    ).selectExpr(
        "threshold", "train_tp", "train_fp", "precision", "recall", "test_tp", "test_fp"
    )


def forest_train_evaluate(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Train the forest and report its metrics on the training and test splits.

    Candidate thresholds that meet the recall and precision targets are written to ``forest_thresholds``.
    """
    scored_df = staged(
        score_holdout(load_examples(spark, source, settings), settings, forest)
    )
    store = TableStore.for_source(spark, source, target)
    store.replace("forest_thresholds", find_qualifying_thresholds(scored_df, settings))
    return build_holdout_report(scored_df, settings)


def forest_scores(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Return the forest's fraud probability, predicted class and alert flag for every feature row."""
    threshold_sql = (
        f"IF({IS_TRAIN}, {settings.train_threshold!r}D, {settings.alert_threshold!r}D)"
    )
    scored_df = score_holdout(load_examples(spark, source, settings), settings, forest)
    return scored_df.selectExpr(
        "*", "score > 0.5D AS predicted", f"score > {threshold_sql} AS flagged"
    )


def forest_operating_points(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """List thresholds that meet the recall and precision targets in training, with their test counts."""
    scored_df = score_holdout(load_examples(spark, source, settings), settings, forest)
    return find_qualifying_thresholds(scored_df, settings)


def forest_feature_importance(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Rank the features by the drop in the forest's test AUC when each is ablated.

    Ablation replaces a feature with its training mean in all test rows, simulating a source failure.
    """
    split_df = with_forest_split(load_examples(spark, source, settings), settings)
    train_df = split_df.filter(IS_TRAIN)
    test_df = spread(split_df.filter(IS_TEST))
    classifier = forest.fit(train_df, settings.seed)
    baseline_auc = evaluate(classifier.score(test_df), LABEL, "score").first().auc
    ablated_df = ablate_features(test_df, train_df, MODEL_FEATURES)
    auc_df = evaluate(
        classifier.score(ablated_df), LABEL, "score", by=["feature"]
    ).select(
        "feature",
        col("auc").alias("auc_without"),
        (lit(baseline_auc).cast("double") - col("auc")).alias("auc_drop"),
    )
    return rank_by(auc_df, "auc_drop", "feature")


def _score_recent_rows(
    examples_df: DataFrame, settings: Settings, forest: Forest
) -> DataFrame:
    classifier = forest.fit(
        examples_df.filter(f"NOT {is_recent_sql(settings)}"), settings.seed
    )
    return classifier.score(examples_df.filter(is_recent_sql(settings)))


def forest_out_of_time(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Run out-of-time validation: train on earlier bookings and evaluate on later ones by month."""
    scored_df = _score_recent_rows(
        load_examples(spark, source, settings), settings, forest
    )
    scored_df = scored_df.selectExpr(
        "trunc(DATE(booking_ts), 'MONTH') AS month", LABEL, "score"
    )
    return evaluate(
        scored_df, LABEL, "score", ["month"], settings.alert_threshold
    ).selectExpr(
        "month",
        "tp + fp + fn + tn AS row_count",
        "tp + fn AS fraud_rows",
        "tp",
        "fp",
        "precision",
        "recall",
        "auc",
    )


def fraud_beyond_rules(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
) -> DataFrame:
    """Report the alert overlap between the forest and each manual rule on recent bookings.

    ``same_budget`` counts the rows that the forest would flag if it raised as many alerts as the
    rule.
    """
    scored_df = _score_recent_rows(
        load_examples(spark, source, settings), settings, forest
    )
    return compare_with_rules(scored_df, settings.alert_threshold)


def compare_with_rules(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Build the ``fraud_beyond_rules`` report for any scored, encoded feature DataFrame."""
    match_count_sql = "INT(risky_agency) + INT(risky_destination) + pay_card"
    rules = {
        "risky_agency": "risky_agency",
        "risky_destination": "risky_destination",
        "card_payment": "pay_card = 1",
        "any_rule": f"{match_count_sql} >= 1",
        "two_rules": f"{match_count_sql} >= 2",
    }
    rule_exprs = (f"{condition} AS {name}" for name, condition in rules.items())
    predictions_df = scored_df.selectExpr("booking_ref", LABEL, "score", *rule_exprs)
    ranked_df = with_row_number(predictions_df, [], ["-score", "booking_ref"], "place")
    alert_budgets = ranked_df.selectExpr(
        *(f"count_if({name})" for name in rules)
    ).first()
    budget_entries_sql = ", ".join(
        f"'{name}', {count}L" for name, count in zip(rules, alert_budgets)
    )
    is_alert = f"score > {threshold!r}D"
    count_conditions = {
        "row_count": "true",
        "rule_flagged": "value",
        "both_flagged": f"value AND {is_alert}",
        "rule_only": f"value AND NOT {is_alert}",
        "forest_only": f"NOT value AND {is_alert}",
        "neither": f"NOT value AND NOT {is_alert}",
        "same_budget": f"place <= map({budget_entries_sql})[column_name]",
    }
    counts_df = (
        cells(ranked_df, list(rules), keep=[LABEL, "score", "place"])
        .groupBy(col("column_name").alias("rule"), LABEL)
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )
    return fill_missing_groups(
        counts_df, {"rule": rules, LABEL: [False, True]}, list(count_conditions)
    )


def score_after_period(
    sources: Sources, store: TableStore, settings: Settings
) -> DataFrame:
    """Score the untrusted web bookings made after the labelled period with the stored forest.

    These bookings are unlabelled. Earlier bookings and logins still count towards their history features.
    """
    if settings.period_end is None:
        raise ValueError("the labelled period has no end, so no booking comes after it")
    model = StoredModel.load(store, FOREST_MODEL)
    features_df = build_features_after_period(sources, settings)
    scored_df = model.score(
        one_hot(features_df, "payment_type", model.payment_indicators)
    ).selectExpr(
        "booking_ref",
        "booking_ts",
        "failed_logins_24h",
        "adr",
        "score",
        f"score > {settings.alert_threshold!r}D AS flagged",
    )
    return store.replace("new_booking_scores", scored_df)


def score_new_bookings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    forest: Forest = Forest(),
    refit: bool = True,
    built: str | None = None,
) -> DataFrame:
    """Flag the bookings made after the labelled period for review, using the stored forest.

    With ``refit``, the forest is first retrained on all labelled rows. These are read from ``built``,
    a build output directory, if it is given. New bookings are always read from the raw ``source``.
    """
    if not Location(spark, source_path(source, "booking_log")).exists():
        raise ValueError(
            f"{source} has no booking log; the target of a build belongs in 'built'"
        )
    store = TableStore.for_source(spark, source, target)
    if refit:
        classifier = forest.fit(
            load_examples(spark, built or source, settings), settings.seed
        )
        to_stored_model(classifier).save(store, FOREST_MODEL)
    return score_after_period(Sources.at(spark, source), store, settings)
