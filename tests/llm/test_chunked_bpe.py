import os
import re
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.chunked_bpe import (
    DEFAULT_TOKENIZER_FILE,
    decode,
    encode_documents,
    load_vocabulary,
    split_chunks,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.results import assert_same_rows, physical_plan

TEXT_FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}.'!7é你😀"]
TEXT_FRAGMENTS += ["  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def whole(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_chunks(definition):
    vocabulary = Vocabulary(definition)
    return lambda chunks: vocabulary.join(
        chunks, vocabulary.encode_all(chunks)
    ).tolist()


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)),
    st.sets(st.integers(1, 60)),
)
def test_chunked_encoding_matches_full_text_for_any_split_points(
    whole, by_chunks, fragments, split_points
):
    text = "".join(fragments)
    boundaries = [0, *sorted(split_points), None]
    chunks = [
        text[start:end].encode()
        for start, end in zip(boundaries, boundaries[1:])
        if text[start:end]
    ]
    assert by_chunks(chunks) == whole(text)


def test_whitespace_classification_matches_reference_tokenizer(whole, by_chunks):
    text = "".join(
        f"!{char}{char}\n\n{char} a" for char in map(chr, [*range(0x3100), 0xFEFF])
    )
    assert by_chunks(split_chunks([text.encode()], 64)[0]) == whole(text)


def test_chunk_boundaries_are_stable_when_passage_is_shifted():
    passage = generate_text(0, 2000).encode()
    original_chunks, shifted_chunks = split_chunks(
        [passage, b"something before it " + passage + b" after"], 256
    )
    assert b"".join(original_chunks) == passage and len(original_chunks) > 30
    assert len(set(original_chunks) - set(shifted_chunks)) <= 3


@pytest.mark.parametrize(("chunk_bytes", "broadcast_keys"), [(512, 1000), (32, 0)])
def test_token_ids_match_full_text_encoding_and_round_trip(
    spark, whole, chunk_bytes, broadcast_keys
):
    passage = "".join(Random(0).choices(TEXT_FRAGMENTS, k=3000))
    overlapping_texts = [
        f"{generate_text(n, 30 + n)} {passage} {generate_text(-n, 9)}"
        for n in range(20)
    ]
    long_word = generate_text(1, 20_000).replace(" ", "").replace(".", "")
    rows = [
        *enumerate([*overlapping_texts, long_word, " " * 50_000]),
        *edge_case_rows(),
    ]
    vocabulary = load_vocabulary(spark)
    docs = with_conflicting_columns(documents(spark, rows))
    encoded = encode_documents(docs, vocabulary, chunk_bytes, broadcast_keys)
    result = encoded.withColumn(
        "text", decode(F.col("token_ids"), vocabulary)
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.token_ids, row.text) for row in result],
        [(row[0], whole(row[1]), row[1] or "") for row in rows],
    )
    assert all(
        2 * row.n_reused_chunks > row.n_chunks
        for row in result
        if row.doc_id in range(20)
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_text_shuffle_is_reused_by_both_joins(spark, whole, out, broadcast_keys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(doc_id, generate_text(0, 300)) for doc_id in (1, 1, 2, None)] + [
        (None, generate_text(1, 300))
    ] * 2
    documents(session, rows).write.parquet(out)
    docs = session.read.parquet(out)
    vocabulary = load_vocabulary(session)
    encoded = encode_documents(docs, vocabulary, broadcast_keys=broadcast_keys)
    result = encoded.collect()
    assert sorted(row.token_ids for row in result) == sorted(
        whole(text) for _, text in rows
    )
    assert all(row.n_reused_chunks == row.n_chunks for row in result)
    assert re.search(r"ReusedExchange \[[^]]*text#", physical_plan(encoded))


def test_decoding_malformed_sequences_matches_reference_tokenizer(spark, definition):
    sequences = [[47249], [101, 47249, 50256, 222], [60_000, 13], []]
    df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [None]]], "ids array<int>"
    )
    decoded = [
        row[0] for row in df.select(decode(df.ids, load_vocabulary(spark))).collect()
    ]
    expected = Tokenizer.from_str(definition).decode_batch(
        sequences, skip_special_tokens=False
    )
    assert decoded == [*expected, "", ""]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
