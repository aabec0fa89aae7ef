from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from staywatch.llm import jobs, quality_classifier
from staywatch.llm.quality_classifier import (
    NeighbourModel,
    fit_neighbours,
    score_quality,
)
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_prose,
    read_sample_rows,
    table,
    to_multiset,
    with_conflicting_columns,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def make_corpus():
    """Return synthetic rows with clean prose at even IDs and uppercase spam at odd IDs."""
    texts = (
        (
            generate_prose(80, n).upper().replace(" ", "!! ")
            if n % 2
            else generate_prose(80, n)
        )
        for n in range(80)
    )
    return list(enumerate(texts))


def test_blockwise_voting_matches_brute_force_knn(monkeypatch):
    monkeypatch.setattr(quality_classifier, "SIMILARITIES_PER_BLOCK", 2000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    model = NeighbourModel(
        np.ones(1), np.ones((1, 8)), points[:300], rng.integers(0, 2, 300)
    )
    similarities = points[300:] @ model.vectors.T
    nearest = np.argsort(-similarities, axis=1)[:, :7]
    weights = np.take_along_axis(similarities, nearest, axis=1)
    expected = np.average(model.labels[nearest], axis=1, weights=weights)
    assert model.vote(points[300:], 7) == pytest.approx(expected)


def test_voting_includes_ties_and_ignores_negative_similarities():
    vectors = np.array([[1.0, 0], [1, 0], [1, 0], [-1, 0]])
    model = NeighbourModel(np.ones(1), np.ones((1, 2)), vectors, np.array([1, 0, 0, 1]))
    assert [model.vote(vectors[:1], k)[0] for k in (1, 9)] == pytest.approx([1 / 3] * 2)


def test_scores_unseen_and_edge_case_rows_by_text_only(spark):
    rows = [*make_corpus(), make_corpus()[0], *edge_case_documents()]
    docs = with_conflicting_columns(
        documents(spark, rows), "quality", "score", "counts"
    )
    label_rows = [
        *((n, 1 - n % 2) for n in range(40)),
        (0, 1),
        (41, None),
        (None, 0),
        (42, 7),
        (-1, 1),
    ]
    model = fit_neighbours(docs, labels(spark, label_rows))
    assert len(model.labels) == 40

    scores = list(to_multiset(score_quality(docs, model, neighbours=5)).elements())
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert [round(score_by_id[n]) for n in range(40, 80)] == [1, 0] * 20
    assert [score_by_id[n] for n in (9000, 9001, 9002)] == [0, 0, 0]
    assert sorted(score for doc_id, score in scores if doc_id is None) == [
        0,
        score_by_id[9007],
    ]


def test_max_examples_limits_training_set_size(spark):
    labels_df = labels(spark, [(n, n % 2) for n in range(500)])
    assert (
        len(
            fit_neighbours(
                documents(spark, make_corpus()), labels_df, max_examples=12
            ).vectors
        )
        == 12
    )


def test_empty_tables(spark):
    model = fit_neighbours(documents(spark, []), labels(spark, []))
    assert score_quality(documents(spark, []), model).count() == 0
    assert to_multiset(
        score_quality(documents(spark, make_corpus()[:1]), model)
    ) == Counter([(0, 0.0)])


def test_per_class_recall_on_held_out_samples(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    true_labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    scores_df = jobs.quality_scores(spark, str(sample_dir))
    held_out = to_multiset(scores_df.filter("held_out"), "doc_id", "predicted")
    confusion = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, predicted in held_out
        if doc_id in true_labels
    )
    for label in (0, 1):
        assert (
            confusion[label, label]
            >= 0.97 * (confusion[label, 0] + confusion[label, 1])
            > 0
        )
