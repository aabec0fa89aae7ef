"""Class-balanced logistic regression with standardised, comparable coefficients."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from staywatch.models.fitting import VECTOR, training_set


def standardised_logistic(penalty: float) -> Pipeline:
    """Build a pipeline that standardises the features and applies logistic regression.

    Scaling uses the unweighted mean and sample standard deviation. L2 regularisation adds
    ``penalty`` times the sum of the squared feature coefficients to the mean loss.
    """
    scaler = StandardScaler(inputCol=VECTOR, outputCol="_scaled", withMean=True)
    regression = LogisticRegression(
        featuresCol="_scaled",
        regParam=2 * penalty,
        standardization=False,
        maxIter=500,
        tol=1e-8,
    )
    return Pipeline(stages=[scaler, regression])


def logistic_coefficients(
    examples: DataFrame, feature_names: Sequence[str], penalty: float = 0.005
) -> DataFrame:
    """Return one ``coefficient`` per ``term``: each standardised feature and the intercept.

    Fits ``standardised_logistic`` with balanced class weights. Single-class input returns no rows.
    """
    with training_set(examples) as train_set:
        pipeline_model = train_set.fit_balanced(standardised_logistic(penalty)).model
    model = pipeline_model and pipeline_model.stages[-1]
    terms = (
        dict(zip(feature_names, model.coefficients), intercept=model.intercept)
        if model
        else {}
    )
    table = pa.table({"term": list(terms), "coefficient": list(terms.values())})
    return examples.sparkSession.createDataFrame(
        table, "term string, coefficient double"
    )
