"""Derive token counts and coarse topic labels for corpora that lack them."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.texts import ALPHANUMERIC_TABLE, TextBuffer, to_utf8_bytes

DEFAULT_TOPIC = "general"

# Keywords for each topic in English, French, German and Spanish.
TOPIC_KEYWORDS = {
    "computing": "code compiler database logiciel password python server servidor software token",
    "finance": "aktie bank bourse dinero dividend invoice loan payment rechnung stock tax",
    "health": "arzt disease doctor enfermedad krankheit maladie patient santé symptom therapy",
    "law": "contract copyright court droit gesetz law ley license licensed rights tribunal",
    "science": "ciencia equation experiment forschung hypothesis molecule recherche theorem",
    "sport": "championship coach équipe fútbol goal league mannschaft stadium tournament",
}


def text_profile(text: Column, keywords: Mapping[str, str] = TOPIC_KEYWORDS) -> Column:
    """Return a struct of ``n_tokens`` and the ``topic`` with the most keyword matches.

    ``n_tokens`` is the word count plus one end-of-text token. Ties go to the topic listed first.
    Null texts and texts with no keyword match get ``DEFAULT_TOPIC``.
    """
    topic_names = [DEFAULT_TOPIC, *keywords]
    keyword_spans = TextBuffer([words.encode() for words in keywords.values()]).words(
        ALPHANUMERIC_TABLE
    )
    keyword_hashes, first_occurrence = np.unique(
        keyword_spans.hashes, return_index=True
    )
    keyword_to_topic = np.searchsorted(
        keyword_spans.first, first_occurrence, side="right"
    )

    @F.arrow_udf("n_tokens long, topic string")
    def profile(column: pa.Array) -> pa.Array:
        texts = TextBuffer([text.lower() for text in to_utf8_bytes(column)])
        n_tokens = np.diff(np.searchsorted(texts.word_ranges()[0], texts.starts)) + 1
        words = texts.words(ALPHANUMERIC_TABLE)
        keyword_idx = pd.Index(keyword_hashes).get_indexer(words.hashes)
        matches = np.flatnonzero(keyword_idx >= 0)
        match_counts = np.zeros((len(column), len(topic_names)), np.int64)
        text_idx = np.searchsorted(words.first, matches, side="right") - 1
        np.add.at(match_counts, (text_idx, keyword_to_topic[keyword_idx[matches]]), 1)
        topics = pa.array(topic_names).take(match_counts.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(n_tokens), topics], ["n_tokens", "topic"]
        )

    return profile(text)
