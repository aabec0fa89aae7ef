from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from staywatch.llm.token_files import read_token_files
from staywatch.sources.workspace import staged
from tests.llm.corpora import (
    replace_words,
    edge_case_documents,
    generate_prose,
    table,
    to_multiset,
    with_conflicting_columns,
)

# Synthetic benchmark question.
QUESTION = generate_prose(30, "question")


def documents(spark, rows):
    full_rows = [
        (doc_id, text, "xx", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    column_types = {
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    return table(spark, full_rows, doc_id=pa.int64(), **column_types)


@pytest.fixture
def source(spark, tmp_path) -> str:
    benchmark_df = table(spark, [(1, QUESTION)], item_id=pa.int64(), text=pa.string())
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, source, tmp_path):
    clean_rows = [(n, generate_prose(300, n), f"small{n % 4}") for n in range(20)]
    hot_rows = [(n, generate_prose(300, n), "hot") for n in range(100, 200)]
    rejected_rows = [
        (20, generate_prose(200, 20).replace(" ", "$$$ "), "small0"),
        (21, replace_words(clean_rows[0][1], 2, 0), "small1"),
        (22, f"Home | Rooms | Offers | Help\n{clean_rows[1][1]}", "small2"),
        (23, f"{generate_prose(200, 23)} {QUESTION}", "small3"),
    ]
    documents(spark, clean_rows + hot_rows + rejected_rows).write.parquet(
        f"{source}/documents.parquet"
    )
    index_df = corpus_pipeline.run(spark, source, str(tmp_path / "tokens"))
    output_ids = {doc_id for (doc_id,) in to_multiset(index_df, "doc_id")}
    assert {doc_id for doc_id in output_ids if doc_id < 100} == set(range(20))
    assert 40 < len(output_ids) - 20 < 60
    assert read_token_files(spark, tmp_path / "tokens").count() == len(output_ids)


def test_stages_handle_edge_case_rows_and_conflicting_columns(spark, source):
    rows = [(doc_id, text, None) for doc_id, text in edge_case_documents()]
    docs = with_conflicting_columns(
        documents(spark, rows), "kept", "component_id", "contaminated", "slot"
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, stage in filters:
        docs = staged(stage(spark, docs, source))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            Counter(
                doc_id for doc_id, _ in to_multiset(docs, "doc_id", "kept").elements()
            )
        )
    assert ids_by_stage[0] == {9006: 1, 9007: 2, None: 1, 9008: 2}
    assert ids_by_stage[1:] == [{9006: 1, 9007: 1, None: 1, 9008: 1}] * 3
    assert encode(spark, docs, source).count() == 4


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, source, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, documents(spark, []), source).count()
        == 0
    )
