"""Test the corpus pipeline on synthetic documents that exercise every filter stage."""

import pytest

import corpus_pipeline
from aislewise.operators.small_tables import create_small_table
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text

QUESTION = generate_text(1, 15)
ARTICLE = generate_text(2, 20_000)
CLEAN = [(n, generate_text(n + 10, 60)) for n in range(100)]
# "zork" is a placeholder insult.
TOXIC = [
    (n, " zork ".join(generate_text(7 * n + part, 12) for part in range(5)))
    for n in range(100, 120)
]
DUPLICATES = [
    (200, "spaced copy of a text"),
    (201, "spaced  copy of a text"),
    (202, ARTICLE),
    (203, f"{ARTICLE} more"),
]
CONTAMINATED = [(300, f"{generate_text(3, 30)} {QUESTION}")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n >= 100)) for n in range(0, 120, 2)]
    make_documents(
        spark, CLEAN + TOXIC + DUPLICATES + CONTAMINATED + EDGE_CASE_ROWS
    ).write.parquet(f"{path}/documents.parquet")
    create_small_table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_table(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, folder, tokenizer
):
    encoded = corpus_pipeline.run(spark, folder).collect()
    decoded = [(row.doc_id, tokenizer.decode(row.token_ids)) for row in encoded]
    assert decoded == [(row.doc_id, row.text) for row in encoded]
    distinct_edge_case_rows = {row for row in EDGE_CASE_ROWS if row[1]}
    assert len(decoded) == len(set(decoded))
    assert set(decoded) == {
        *CLEAN,
        DUPLICATES[1],
        DUPLICATES[2],
        *distinct_edge_case_rows,
    }


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = make_documents(spark, [])
    *filtered_dfs, tokenized_df = [
        stage(spark, empty_df, folder) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == empty_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert tokenized_df.isEmpty()
