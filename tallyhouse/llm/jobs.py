"""Jobs that run each corpus operator on an input directory and emit one summary row per input row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars) and, for the jobs that
need them, ``embeddings`` (vec_id, embedding) and ``labels`` (doc_id, toxic).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    chosen_path,
    chunked_bpe,
    hyperplanes,
    lm_scoring,
    pii,
    quality_rules,
    raking,
    sentence_spans,
    sharding,
    toxicity,
)
from tallyhouse.llm.corpus import is_held_out, read_table, text_or_empty


def context_tree_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with language models trained on a 90% split of the corpus."""
    return lm_scoring.score_documents(read_table(spark, input_dir, "documents"))


def repeated_span_removal(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove sentence spans that already occurred earlier in the corpus from each document."""
    return sentence_spans.remove_repeated_spans(
        read_table(spark, input_dir, "documents")
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the PII spans in each document.

    The counts and ``base_sha256`` cover only spans flagged ``certain``. ``spans`` also includes
    those added by the classifier, each formatted as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    return pii.find_personal_data(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and result under the current policy.

    ``base_failed`` flags documents that are too short or too repetitive to pass any policy.
    """
    ledger_df = quality_rules.evaluate_rules(read_table(spark, input_dir, "documents"))
    result_df = quality_rules.apply_policy(ledger_df).withColumn(
        "base_failed", ~quality_rules.BASE_POLICY.keeps(F.col("failures"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return result_df.select(*leading_cols, *result_df.drop(*leading_cols).columns)


def near_duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents by 3-word shingle Jaccard similarity >= 0.85 and pick one per cluster."""
    config = chosen_path.JaccardSearchConfig(shingle_words=3, threshold=0.85)
    return chosen_path.find_near_duplicate_components(
        read_table(spark, input_dir, "documents"), config
    )


def near_duplicate_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors by cosine similarity >= 0.9 and pick one per cluster."""
    return hyperplanes.find_near_duplicate_vectors(
        read_table(spark, input_dir, "embeddings")
    )


def raked_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return raking.build_mixture_plan(read_table(spark, input_dir, "documents"))


def rendezvous_shards(
    spark: SparkSession, input_dir: str, shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot across equally weighted shards.

    ``grown_shard`` is the assignment after adding one shard. ``size`` is the text length in bytes
    plus a 16-byte header. ``law`` is ``key``, meaning that the assignment depends only on the id
    and the shard count.
    """
    text = text_or_empty()
    records_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (shards + 1))
    assigned_df = sharding.assign_shards(records_df, [1.0] * shards)
    return assigned_df.withColumn("grown_shard", grown_shard)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out 20% of the labels from training."""
    docs_df = read_table(spark, input_dir, "documents")
    held_out = is_held_out(5)
    train_labels_df = read_table(spark, input_dir, "labels").filter(~held_out)
    scores_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, train_labels_df)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs_df = read_table(spark, input_dir, "documents")
    vocabulary = chunked_bpe.load_vocabulary(spark)
    return chunked_bpe.encode_documents(docs_df, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_chunks",
        "n_reused_chunks",
    )
