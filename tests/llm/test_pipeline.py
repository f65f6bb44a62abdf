import pytest

import corpus_pipeline
from tests.llm.corpora import edge_case_rows, generate_text
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
QUESTION = generate_text("question", 20)


@pytest.fixture(scope="module")
def data_dir(table, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = {
        1: generate_text(1, 80),
        2: "12345 !!!",
        3: None,
        4: generate_text(4, 80).replace("k", "K"),
        5: generate_text(4, 80),
        6: generate_text(6, 3000),
        7: generate_text(6, 3000) + " ka",
        8: f"{generate_text(8, 40)} {QUESTION}",
        9: generate_text(9, 80),
    }
    rows = [
        (doc_id, text, "xx" if doc_id < 9 else None, None, None)
        for doc_id, text in texts.items()
    ]
    table(SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    table("item_id bigint, text string", [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_pipeline_applies_all_stages(spark, data_dir):
    result = corpus_pipeline.run(spark, data_dir).collect()
    expected = {
        1: generate_text(1, 80),
        5: generate_text(4, 80),
        6: generate_text(6, 3000),
        9: generate_text(9, 80),
    }
    assert to_multiset((row.doc_id, row.text) for row in result) == to_multiset(
        expected.items()
    )
    assert all(row.n_tokens == len(row.token_ids) > 80 for row in result)


@pytest.mark.parametrize(("stage_no", "n_kept"), list(enumerate([10, 9, 8, 13, 13])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, documents, data_dir, stage_no, n_kept
):
    _, stage = corpus_pipeline.STAGES[stage_no]
    docs = documents([(*row, "xx", None, None) for row in edge_case_rows()], SCHEMA)
    result = stage(spark, docs, data_dir)
    assert result.count() == n_kept
    if stage_no < len(corpus_pipeline.STAGES) - 1:
        assert result.columns == docs.columns
        assert to_multiset(result) <= to_multiset(docs)
    assert stage(spark, documents([], SCHEMA), data_dir).collect() == []
