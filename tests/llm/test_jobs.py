"""End-to-end tests for every job, run against the sample corpus and an empty corpus."""

import hashlib
import os
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.definitions import render_definition
from tallyhouse.llm import jobs
from tallyhouse.llm.chunked_bpe import DEFAULT_TOKENIZER_FILE
from tests.llm.test_chosen_path import brute_force_near_duplicates as exact_components
from tests.support.plans import stored_plans
from tests.support.results import assert_same_rows, physical_plan

LEADING_COLUMNS = {
    "context_tree_scores": "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "train_tokens bigint, base_score double, score double",
    "repeated_span_removal": "doc_id bigint, text string",
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, "
    "n_phone bigint, base_sha256 string, spans string",
    "quality_ledger": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "near_duplicate_documents": "doc_id bigint, n_shingles bigint, component_id bigint, "
    "kept boolean",
    "near_duplicate_embeddings": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "raked_mixture": "doc_id bigint, source string, lang string, topic string, n_tokens bigint",
    "rendezvous_shards": "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
    "slot bigint, grown_shard int",
    "toxicity_scores": "doc_id bigint, held_out boolean, score double, predicted int",
    "bpe_round_trip": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}
SQL_ONLY = ("personal_data_spans", "quality_ledger", "rendezvous_shards")


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for filename in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, filename)).empty_table(),
            corpus_dir / filename,
        )
    return str(corpus_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("name", LEADING_COLUMNS)
def test_job_returns_one_row_per_input_row(spark, sample_dir, empty_corpus, name):
    table = "embeddings" if "embeddings" in name else "documents"
    for input_dir in (sample_dir, empty_corpus):
        with stored_plans(spark) as plans:
            result_df = getattr(jobs, name)(spark, input_dir)
        input_ids = pq.read_table(f"{input_dir}/{table}.parquet").column(0).to_pylist()
        assert sorted(row[0] for row in result_df.collect()) == sorted(input_ids)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            LEADING_COLUMNS[name]
        )

        forbidden_operators = [
            "Cartesian",
            "NestedLoop",
            *["Python", "Arrow", "Pandas"] * (name in SQL_ONLY),
        ]
        assert [
            op
            for op in forbidden_operators
            if op in "".join(plans) + physical_plan(result_df)
        ] == []


def test_quality_metrics_match_sql_definition(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(render_definition("text_measurements")).fetchall()
    actual = jobs.quality_ledger(spark, sample_dir).collect()
    assert_same_rows([row[:7] for row in actual], expected)


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    actual = jobs.near_duplicate_documents(spark, sample_dir).collect()
    assert_same_rows(actual, exact_components(texts, 3, 85))


def test_sharding_reports_sizes_and_moves_records_only_to_new_shard(
    spark, sample_dir, texts
):
    rows = jobs.rendezvous_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.shard < 40 and row.grown_shard in (row.shard, 40) for row in rows)


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    def compute_digests(text):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(token_ids, skip_special_tokens=False)
        return (
            len(token_ids),
            sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            sha256(decoded.encode()),
        )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    rows = [row[:4] for row in jobs.bpe_round_trip(spark, sample_dir).collect()]
    assert_same_rows(rows, [(doc_id, *compute_digests(text)) for doc_id, text in texts])


def test_toxicity_has_high_recall_and_low_false_positive_rate_on_held_out_set(
    spark, data_root
):
    input_dir = str(data_root / "sf0.1")
    scores_df = jobs.toxicity_scores(spark, input_dir).where("held_out")
    rows = scores_df.join(
        spark.read.parquet(f"{input_dir}/labels.parquet"), "doc_id"
    ).collect()
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.02
