"""Byte-level BPE that encodes text shared between documents only once.

Texts are split by content-defined chunking with a rolling hash, so the same passage produces the
same chunks wherever it appears. Chunks that occur in multiple rows are encoded once, and their
token ids are joined back to those rows. Chunk boundaries can fall inside words, so the text around
each boundary is re-encoded in a growing window until the new ids agree with those of the chunks.
The result is identical to encoding the whole text.
"""

import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    Columns,
    limit_arrow_batch_size,
    map_batches,
    broadcast_with_code,
)
from tallyhouse.llm.corpus import MAX_BROADCAST_KEYS, text_or_empty
from tallyhouse.llm.texts import (
    TextBuffer,
    to_utf8_bytes,
    to_list_array,
    counts_to_offsets,
)
from tallyhouse.llm.vocabulary import Vocabulary
from tallyhouse.operators.joins import lookup
from tallyhouse.session import scratch_table

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
WINDOW_BYTES = 16

_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load a tokenizer file from the driver's filesystem and broadcast it.

    ``path`` defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    limit_arrow_batch_size(spark)
    with open(path, encoding="utf-8") as file:
        return broadcast_with_code(spark, Vocabulary(file.read()))


def encode_documents(
    docs: DataFrame,
    vocabulary: Broadcast,
    chunk_bytes: int = 512,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_chunks`` and ``n_reused_chunks`` for each input row.

    No special tokens are added, but any that appear in the text are encoded to their ids.
    ``chunk_bytes`` is the approximate chunk size; it affects performance but never the ids. If at
    most ``broadcast_keys`` distinct texts contain a shared chunk, only those are shuffled;
    otherwise all texts are shuffled once.

    ``round_trip`` adds ``packed_ids`` (the ids as little-endian 32-bit integers) and the
    ``decoded`` text. This matches ``decode`` but avoids a second Python worker per task.

    Null or empty texts produce no ids, and texts are never truncated. Invalid UTF-8 is replaced
    with U+FFFD. Duplicate rows and null ids are preserved. Other columns are ignored, and empty
    input returns no rows.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokenizer: Vocabulary = vocabulary.value
        doc_chunks = split_chunks(to_utf8_bytes(batch["text"]), chunk_bytes)
        # Match ids to chunks by their decoded bytes, so hash collisions cannot affect the result.
        reused_encodings = {
            tokenizer.spell(token_ids): token_ids
            for token_ids in set(batch["encoded"].flatten().to_pylist())
        }
        new_chunks = list(
            {chunk for chunks in doc_chunks for chunk in chunks}
            - reused_encodings.keys()
        )
        chunk_to_ids = reused_encodings | dict(
            zip(new_chunks, tokenizer.encode_all(new_chunks))
        )
        token_ids = [
            tokenizer.join(chunks, [chunk_to_ids[chunk] for chunk in chunks])
            for chunks in doc_chunks
        ]
        token_array = to_list_array(
            np.concatenate(token_ids).astype(np.int32),
            counts_to_offsets(list(map(len, token_ids))),
        )
        n_reused = [
            sum(chunk in reused_encodings for chunk in chunks) for chunks in doc_chunks
        ]
        columns = [batch["doc_id"], token_array, list(map(len, doc_chunks)), n_reused]
        if round_trip:
            columns += [
                ids.astype("<u4").tobytes() for ids in token_ids
            ], tokenizer.decode_all(token_array)
        return columns

    text = F.make_valid_utf8(text_or_empty())
    long_id = F.col("doc_id").cast("long")
    texts = docs.select("doc_id", F.xxhash64(text).alias("content"), text.alias("text"))
    shared_chunks = scratch_table(
        _find_shared_chunks(texts.withColumn("doc_id", long_id), chunk_bytes)
    )
    content_keys = scratch_table(shared_chunks.select("content").distinct())
    shuffled_df = texts
    passthrough_df = texts.limit(0)
    if content_keys.count() <= broadcast_keys:
        shuffled_df, passthrough_df = (
            texts.join(F.broadcast(content_keys), "content", how)
            for how in ("semi", "anti")
        )
    encodings = _encode_shared_chunks(
        shuffled_df, shared_chunks, vocabulary, chunk_bytes
    )
    encodings_by_content = (
        lookup(shared_chunks.select("content", "chunk"), encodings, "chunk")
        .groupBy("content")
        .agg(F.collect_list("ids").alias("encoded"))
    )
    enriched_df = lookup(shuffled_df, encodings_by_content, "content").unionByName(
        passthrough_df, allowMissingColumns=True
    )
    schema = "doc_id long, token_ids array<int>, n_chunks long, n_reused_chunks long"
    if round_trip:
        schema += ", packed_ids binary, decoded string"
    return map_batches(enriched_df.withColumn("doc_id", long_id), encode_batch, schema)


def decode(token_ids: Column, vocabulary: Broadcast) -> Column:
    """Decode token ids to text, including special tokens. Invalid UTF-8 is replaced with U+FFFD.

    Null and out-of-vocabulary ids are skipped, and a null array decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decoded(ids: pa.Array) -> pa.Array:
        return pa.array(vocabulary.value.decode_all(ids), pa.string())

    return decoded(token_ids)


def split_chunks(texts: list[bytes], chunk_bytes: int) -> list[list[bytes]]:
    """Split texts between characters where the gear hash of the last ``WINDOW_BYTES`` is low.

    A boundary must be at least one window past the start of the text and the previous candidate
    boundary, so that periodic text is not split into single bytes.
    """
    buffer = TextBuffer(texts)
    rolling_hash = _GEAR_TABLE.take(buffer.data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    cut_points = np.flatnonzero(rolling_hash[:-1] < 2**16 // chunk_bytes) + 1
    cut_points = cut_points[buffer.data[cut_points] & 0xC0 != 0x80]

    def slice_chunks(start: int, end: int, cut_start: int, cut_end: int) -> list[bytes]:
        candidates = cut_points[cut_start:cut_end].tolist()
        boundaries = [
            b for a, b in zip([start, *candidates], candidates) if b - a >= WINDOW_BYTES
        ]
        return [
            buffer.joined[a:b]
            for a, b in zip([start, *boundaries], [*boundaries, end])
            if a < b
        ]

    starts = buffer.starts[:-1]
    ends = buffer.starts[1:] - 1
    cut_ranges = np.searchsorted(cut_points, starts + WINDOW_BYTES), np.searchsorted(
        cut_points, ends
    )
    return list(map(slice_chunks, starts.tolist(), ends.tolist(), *cut_ranges))


def _index_by_hash(chunks: Iterable[bytes]) -> dict[int, bytes]:
    return {xxhash.xxh3_64_intdigest(chunk) >> 1: chunk for chunk in chunks}


def _find_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the chunks of each distinct text that also occur in another row.

    ``first_id`` is the smallest id among the text's duplicates. For each chunk, exactly one text is
    flagged ``is_owner``.
    """

    def explode_chunks(batch: pa.RecordBatch) -> Columns:
        chunk_maps = [
            _index_by_hash(chunks)
            for chunks in split_chunks(to_utf8_bytes(batch["text"]), chunk_bytes)
        ]
        row_indices = np.repeat(np.arange(len(chunk_maps)), list(map(len, chunk_maps)))
        doc_keys = batch.select(["doc_id", "content"]).take(row_indices)
        return *doc_keys.columns, [key for chunk_map in chunk_maps for key in chunk_map]

    occurrences = scratch_table(
        map_batches(texts, explode_chunks, "doc_id long, content long, chunk long")
    )
    chunk_stats = occurrences.groupBy("chunk").agg(
        F.count("*").alias("n"), F.min("content").alias("owner")
    )
    return (
        lookup(occurrences, chunk_stats.filter("n > 1"), "chunk", how="inner")
        .groupBy("content", "chunk", F.expr("content = owner").alias("is_owner"))
        .agg(F.min("doc_id").alias("first_id"))
    )


def _encode_shared_chunks(
    texts: DataFrame, shared_chunks: DataFrame, vocabulary: Broadcast, chunk_bytes: int
) -> DataFrame:
    """Encode each shared ``chunk`` to packed ``ids``, using the first copy of its owner text.

    This join uses the same ``texts`` columns and join key as the one that attaches the encodings to
    documents, so Spark reuses one shuffle for both. An equality condition on the document id would
    become part of the join key and prevent that reuse.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        chunk_maps = map(
            _index_by_hash, split_chunks(to_utf8_bytes(batch["text"]), chunk_bytes)
        )
        maps_and_keys = zip(chunk_maps, batch["chunks"].to_pylist())
        chunks = {
            key: chunk_map[key]
            for chunk_map, keys in maps_and_keys
            for key in keys
            if key in chunk_map
        }
        return list(chunks), vocabulary.value.encode_all(list(chunks.values()))

    owned_chunks = (
        shared_chunks.filter("is_owner")
        .groupBy("content")
        .agg(
            F.collect_list("chunk").alias("chunks"), F.min("first_id").alias("first_id")
        )
    )
    is_first_copy = "coalesce(doc_id <= first_id, first_id IS NULL)"
    owner_texts = lookup(texts, owned_chunks, "content", how="inner").filter(
        is_first_copy
    )
    return map_batches(owner_texts, encode_batch, "chunk long, ids binary").distinct()
