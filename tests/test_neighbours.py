import numpy as np
import pytest

from staywatch.definitions import load_definition
from staywatch.plans.preparation import (
    approx_fraud_neighbours,
    synthetic_fraud_rows,
)
from tests.compare import run_sql


def generate_points(shape):
    rng = np.random.default_rng(3)
    if shape == "lattice":
        return rng.integers(0, 5, (400, 4)).astype(float)
    points = rng.lognormal(size=(450, 5)) * [100, 30, 2, 1, 0]
    points[:150] = points[0]
    points[150:160] = points[0] + rng.random((10, 5)) * 1e-12
    points[160] = 1e7
    return rng.permutation(points)


def make_points_df(spark, points):
    rows = [(f"p{i}", point.tolist()) for i, point in enumerate(points)]
    return spark.createDataFrame(rows, "name string, v array<double>")


def brute_force(points):
    neighbours = {}
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        ranked = sorted(
            (round(d, 9), f"p{j}", d) for j, d in enumerate(distances) if j != i
        )
        neighbours.update(
            {(f"p{i}", rank): entry[1:] for rank, entry in enumerate(ranked[:5], 1)}
        )
    return neighbours


def examples(spark, positives, negatives):
    vector_expr = "array(DOUBLE(id * id % 17), DOUBLE(id % 2), sqrt(id)) AS v"
    return spark.range(positives + negatives).selectExpr(
        "id", f"id < {positives} AS label", vector_expr, "INT(id % 3) AS fold"
    )


def test_neighbour_and_oversampling_jobs_match_sql_on_edge_cases(spark, odd_source):
    exact = run_sql(load_definition("fraud_neighbours"), odd_source).to_pandas()
    approx = approx_fraud_neighbours(spark, odd_source).toPandas().sort_values("rank")
    max_distance = approx.booking_ref.map(exact.groupby("booking_ref").distance.max())
    assert (
        len(approx) == len(exact)
        and (approx.distance <= max_distance + 1e-9).mean() >= 0.9
    )
    assert approx.groupby("booking_ref").distance.is_monotonic_increasing.all()

    is_fraud = (
        run_sql(load_definition("encoded_features"), odd_source).to_pandas().is_fraud
    )
    synthetic_rows = synthetic_fraud_rows(spark, odd_source).collect()
    assert len(synthetic_rows) == (~is_fraud).sum() - is_fraud.sum()
    assert {row[1:3] for row in synthetic_rows} == set(
        zip(exact.booking_ref, exact.neighbour_ref)
    )
