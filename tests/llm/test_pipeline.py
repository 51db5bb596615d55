"""Tests for the corpus pipeline and its stages. The email address and spam text are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import shown


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, out):
    clean_rows = [
        (n, generate_text(n, 100), "en", "web" if n % 10 else "books")
        for n in range(300)
    ]
    pii_row = (300, f"{generate_text(300, 50)} Write to jo@example.org now.")
    rejected_rows = [
        (301, "BUY NOW $$$ " * 30),
        (302, None),
        (303, apply_random_edits(generate_text(7, 100), 0, 1)),
    ]
    docs = documents(spark, [*clean_rows, pii_row, *rejected_rows])
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    token_rows = corpus_pipeline.run(spark, str(tmp_path), out).collect()

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(f"{out}/{n}_{name}") for n, name in enumerate(stage_names, 1)
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, sampled = (
        {row.doc_id: row for row in df.collect()} for df in stage_dfs
    )
    assert set(filtered) == {*range(301), 303} and set(deduplicated) == set(range(301))
    redacted_text = f"{generate_text(300, 50)} Write to [EMAIL] now."
    assert redacted == deduplicated | {
        300: (300, redacted_text, "en", "web", len(redacted_text))
    }
    assert sampled.items() < redacted.items() and 120 < len(sampled) < 180
    assert sum(row.source == "books" for row in sampled.values()) > 20
    assert {row.doc_id: row.decoded_sha256 for row in token_rows} == {
        doc_id: hashlib.sha256(row.text.encode()).hexdigest()
        for doc_id, row in sampled.items()
    }


@pytest.mark.parametrize(
    ("name", "rows_left"),
    [
        ("quality_rules", [6]),
        ("near_duplicates", [13]),
        ("personal_data", [14]),
        ("mixture", range(1, 15)),
        ("tokens", [14]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, out, name, rows_left
):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    dict(corpus_pipeline.STAGES)[name](spark, docs, "").write.parquet(out)
    result_df = spark.read.parquet(out)
    assert result_df.count() in rows_left
    if name != "tokens":
        assert result_df.dtypes == docs.dtypes and set(shown(result_df)) <= set(
            shown(docs)
        )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
