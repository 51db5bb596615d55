"""Train a recurrent toxicity classifier on a bounded sample and use it to score every text.

Scoring is a single pass with no shuffle. See ``toxicity_model`` for model inputs and training.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import map_batches, broadcast_with_code
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.toxicity_model import ToxicityModel, train
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import scratch_table


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2000,
    bytes_per_class: int = 6 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the texts whose ``toxic`` value in ``labels`` is 1 or 0.

    For each class, up to ``rows_per_class`` untruncated texts totalling at most ``bytes_per_class``
    are sampled by hash and collected to the driver. Text is the only feature. Labels that are null
    or match no document are ignored. Identical texts are deduplicated and count as toxic if any of
    their labels is toxic. If either class is missing, the model predicts a constant base rate.
    """

    def sample_per_class(df: DataFrame, key: str) -> DataFrame:
        ranked_df = df.withColumn("rank", F.xxhash64(key, F.lit(seed))).orderBy(
            "rank", key
        )
        return union_by_name(
            ranked_df.filter(F.col("toxic") == c).limit(rows_per_class) for c in (0, 1)
        )

    valid_labels_df = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .distinct()
    )
    sampled_labels_df = sample_per_class(
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "semi"), "doc_id"
    )
    texts = (
        _select_texts(docs)
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
    )
    texts = scratch_table(texts.agg(F.max("toxic").alias("toxic")))
    texts = texts.withColumns(
        {"key": F.xxhash64("text"), "bytes": F.octet_length("text")}
    )

    sizes_df = sample_per_class(
        texts.drop("text").filter(F.col("bytes") <= bytes_per_class), "key"
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("rank"))
    within_budget_df = sizes_df.withColumn(
        "fits", cumulative_bytes <= bytes_per_class
    ).filter("fits")
    sample = (
        texts.join(F.broadcast(within_budget_df), "key", "semi")
        .toArrow()
        .sort_by("key")
    )
    return train(sample["text"].combine_chunks(), np.array(sample["toxic"], bool), seed)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row's ``doc_id`` and a 0 to 1 ``score`` based on its most toxic window.

    Every window is scored, regardless of text length. A null or empty text is scored as a single
    window of padding. Duplicate rows and null ids pass through. Other columns are ignored, and
    empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    return map_batches(
        _select_texts(docs),
        lambda batch: (batch["doc_id"], broadcast_model.value.score(batch["text"])),
        "doc_id long, score double",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    text = F.make_valid_utf8(text_or_empty())
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))
