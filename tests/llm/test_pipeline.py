"""The corpus pipeline. The address in it is made up for the tests."""

import pytest

import corpus_pipeline
from forgepulse.llm.queries import TABLE_SCHEMAS
from tests.building import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
    words,
)

BENCHMARK_ITEM = prose(25, "item")
CLEAN_TEXTS = [prose(40 + 3 * n, n) for n in range(60)]
LOW_QUALITY_TEXTS = ["### ".join(words(40 + 3 * n, -n)).upper() for n in range(40)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    dirty_texts = [
        CLEAN_TEXTS[5],
        f"{CLEAN_TEXTS[50]} more",
        f"{prose(60, 'leak')} {BENCHMARK_ITEM}",
        f"{prose(60, 'mail')} jo@example.org",
    ]
    tables = {
        "documents": [
            (n, text, "xx", "web", len(text))
            for n, text in enumerate(CLEAN_TEXTS + LOW_QUALITY_TEXTS + dirty_texts)
        ],
        "labels": [(n, int(n < 60), 0) for n in range(100)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    expected_texts = {
        **dict(enumerate(CLEAN_TEXTS)),
        103: f"{prose(60, 'mail')} [EMAIL]",
    }
    result_df = corpus_pipeline.run(spark, folder)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text", "source", "n_chars", "round_trip"
    ) == [
        (doc_id, text, "web", len(text), True)
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, stage):
    edge_case_df = documents(
        spark, [CLEAN_TEXTS[0], prose(50_000, "long"), *EDGE_CASE_TEXTS]
    )
    docs_df = with_conflicting_columns(
        edge_case_df.union(edge_case_df).union(
            create_df(spark, [(None, CLEAN_TEXTS[1])], "doc_id long, text string")
        )
    )
    result_df = stage(spark, docs_df, folder)
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs_df.dtypes
    assert {(None, CLEAN_TEXTS[1]), (0, CLEAN_TEXTS[0])} <= set(
        collect_sorted_tuples(result_df, "doc_id", "text")
    )
    assert stage(spark, docs_df.limit(0), folder).isEmpty()
