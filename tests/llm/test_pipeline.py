"""Test the pipeline end to end with one case per stage. The email address is fictitious."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tests.support import make_arrow_table, table

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "n_chars": "bigint",
}

CLEAN, LEAKY, PRIVATE, ITEM = (
    " ".join(random_words(seed, n)) for seed, n in enumerate([200, 80, 80, 20])
)
TEXTS = [
    CLEAN,
    f"{LEAKY} {ITEM}",
    f"{PRIVATE} jo@example.org",
    CLEAN,
    f"{CLEAN} more",
    *EDGE_CASE_TEXTS,
]
ROWS = [(n, text, None, text and len(text) or 0) for n, text in enumerate(TEXTS)] * 2
EXPECTED_TEXTS = {0: CLEAN, 1: f"{LEAKY} …", 2: f"{PRIVATE} [EMAIL]"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    benchmark = make_arrow_table({"item_id": "bigint", "text": "string"}, [(1, ITEM)])
    pq.write_table(benchmark, path / "benchmark.parquet")
    pq.write_table(make_arrow_table(DOCUMENTS_SCHEMA, ROWS), path / "documents.parquet")
    return str(path)


def test_pipeline_applies_all_stages(spark, folder):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted((row.doc_id, tokenizer.decode(row.token_ids)) for row in rows) == [
        *EXPECTED_TEXTS.items()
    ]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [*ROWS, {}]), "kept", "spans", "_before"
    )
    result_df = materialize(stage(spark, docs_df, folder))
    rows = result_df.collect()
    assert {(row.kept, row.spans, row["_before"]) for row in rows} == {("mine",) * 3}
    if stage is not corpus_pipeline.encode:
        assert result_df.dtypes == docs_df.dtypes
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert stage(spark, table(spark, DOCUMENTS_SCHEMA, []), folder).collect() == []
