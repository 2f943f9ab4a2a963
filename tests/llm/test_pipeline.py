"""End-to-end pipeline tests on documents with synthetic duplicates and benchmark contamination."""

import pytest

import corpus_pipeline
from marketloom.sources.scratch import materialize
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    read_stored_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def folder(spark, small_data, tmp_path):
    spark.read.parquet(f"{small_data}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    [(question,), *_] = read_stored_rows(folder, "benchmark", "text")
    alpha_text, omega_text = (
        " ".join(f"{prefix}{i}" for i in range(300)) for prefix in ("alpha", "omega")
    )
    extra_rows = [
        (100, alpha_text),
        (101, alpha_text.upper()),
        (102, omega_text),
        (103, f"{omega_text} end"),
        (104, f"Quiz: {question}"),
    ]
    unlabeled_rows = [
        (105, "omega alpha word", None),
        (106, "совсем другой язык", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(*row, "en") for row in EDGE_CASE_ROWS + extra_rows] + unlabeled_rows,
        )
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        output_df = materialize(stage(spark, docs_df, folder), name)
        assert output_df.dtypes == docs_df.dtypes or name == "byte_bpe"
        dropped_ids.append(
            to_multiset(docs_df.select("doc_id"))
            - to_multiset(output_df.select("doc_id"))
        )
        docs_df = output_df
    assert dropped_ids == [
        to_multiset(zip(ids))
        for ids in ([1, 2, 3, None, 2**62, 106], [4, 100], [103], [104], [])
    ]
    assert docs_df.filter("n_tokens = 0 OR length(ids) <> 4 * n_tokens").isEmpty()


def test_empty_input_passes_through_every_stage(spark, folder):
    create_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == ["doc_id", "n_tokens", "ids"] and result_df.isEmpty()
