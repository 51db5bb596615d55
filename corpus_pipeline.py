"""From raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage reads the full output of the previous stage. Outputs are written to Parquet and read back,
so a lost executor recomputes at most part of one stage, and every stage can be inspected afterwards.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT

Nulls in any column, duplicate rows and extra columns pass through unless a stage says otherwise.
Texts are never truncated, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import chosen_path, chunked_bpe, pii, quality_rules, raking
from tallyhouse.llm.corpus import read_table
from tallyhouse.session import build_session, resolve_output_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including all null and empty texts."""
    return quality_rules.filter_passing_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id from each group that shares 80% of its five-word shingles."""
    return chosen_path.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. No rows are dropped."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, flattening the source, language and topic distributions."""
    return raking.sample_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 for each row."""
    vocabulary = chunked_bpe.load_vocabulary(spark)
    return chunked_bpe.encode_documents(docs, vocabulary, round_trip=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixture", mix_to_targets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a new subdirectory of ``output_dir`` (default: the shared scratch directory).
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, sf_dir)
        path = f"{base_dir}/{stage_number}_{name}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", metavar="INPUT", help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT", help="a new folder for the stages' results"
    )
    run(build_session(), **vars(parser.parse_args()))
