import hashlib

import pytest

import corpus_pipeline
from feedmart.llm import queries
from feedmart.llm.byte_pairs import decode_documents
from feedmart.session import materialize
from tests.builders import create_dataframe, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    insulting,
    edge_case_documents,
    prose,
)

LABELLED_DOCUMENTS = [
    (100 + n, (prose if n % 4 else insulting)(100 + n), "abc"[n % 3])
    for n in range(300)
]
# The email address is synthetic test data.
INJECTED_DOCUMENTS = [
    (500, insulting(500), "c"),
    (501, prose(501), "d"),
    (502, prose(501).replace("the", "THE").replace(" ", "\n"), "d"),
    (503, f"{prose(503)} jo@example.org", "d"),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, *_ in LABELLED_DOCUMENTS]
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_transforms_edge_case_rows_and_preserves_schema(spark, folder):
    stage_dfs = [edge_case_documents(spark, [*LABELLED_DOCUMENTS, *INJECTED_DOCUMENTS])]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder), name))
    raw, filtered, deduplicated, masked, mixed = (
        rows(df, "doc_id", "text", "n_chars") for df in stage_dfs[:-1]
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    assert {row[0] for row in set(raw) - set(filtered)} == {*range(100, 400, 4), 500}
    assert len(filtered) == len(EDGE_CASE_ROWS) + 225 + 3
    assert {row[0] for row in filtered} - {row[0] for row in deduplicated} == {
        2,
        3,
        502,
    } and len(deduplicated) == len(filtered) - 6
    assert set(masked) - set(deduplicated) == {
        (503, text := f"{prose(503)} [EMAIL]", len(text))
    }
    assert set(mixed) <= set(masked) and [row[0] for row in mixed].count(503) == 3
    decoded_df = decode_documents(stage_dfs[-1], queries.load_tokenizer())
    assert sorted(rows(decoded_df, "decoded", "decoded_sha256")) == sorted(
        (utf8 := (text or "").encode(), hashlib.sha256(utf8).hexdigest())
        for _, text, _ in mixed
    )


def test_empty_corpus_returns_no_tokens(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
