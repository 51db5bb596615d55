"""Detect and redact PII using weak supervision, with no hand-labelled examples.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. A single
aggregation counts the vote patterns across the corpus. From those counts, expectation-maximisation
estimates each labeler's reliability, and the resulting soft labels train a span classifier. The
classifier runs as a row-level Spark SQL expression, so texts are read twice and never shuffled.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import pack_rows, text_or_empty
from tallyhouse.llm.expressions import (
    let,
    let_both,
    find_matches,
    evaluate_once,
    prefix_scan,
)
from tallyhouse.llm.label_model import fit_label_model, fit_logistic, build_prior_model
from tallyhouse.llm.pii_labelers import (
    CONTEXT_CHARS,
    PII_KINDS,
    LABELERS,
    SPAN_FEATURES,
    PiiKind,
)

EVIDENCE_BITS = len(LABELERS) + len(SPAN_FEATURES)


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's kind, votes and features, plus the labeler reliabilities."""

    kind_weights: tuple[float, ...]
    evidence_weights: tuple[float, ...]
    reliabilities: Mapping[str, float]

    def chance(self, span: Column) -> Column:
        terms = [
            F.getbit(span["evidence"], F.lit(bit)) * weight
            for bit, weight in enumerate(self.evidence_weights)
        ]
        return 1 / (
            1 + F.exp(-sum(terms, F.lit(list(self.kind_weights))[span["kind"]]))
        )


def fit_span_classifier(docs_df: DataFrame) -> SpanClassifier:
    """Fit a classifier on the candidate spans of all texts, or return the prior if there are none.

    Collects at most one row per combination of kind and ``EVIDENCE_BITS``-bit pattern.
    """
    candidates_df = docs_df.select(F.inline(_find_candidate_spans(text_or_empty())))
    pattern_counts = sorted(candidates_df.groupBy("kind", "evidence").count().collect())
    kinds, evidence, counts = np.array(pattern_counts, dtype=np.int64).reshape(-1, 3).T
    bits = evidence[:, None] >> np.arange(EVIDENCE_BITS) & 1
    polarities = np.array(list(LABELERS.values()))
    label_model, soft_labels = fit_label_model(
        bits[:, : len(polarities)], counts, polarities
    )

    prior = build_prior_model(polarities)
    intercept = prior.log_odds(np.zeros(len(polarities)))
    vote_weights = prior.log_odds(np.eye(len(polarities))) - intercept
    prior_mean = np.concatenate(
        [np.full(len(PII_KINDS), intercept), vote_weights, np.zeros(len(SPAN_FEATURES))]
    )
    features = np.hstack([np.eye(len(PII_KINDS))[kinds], bits])
    weights = fit_logistic(features, soft_labels, counts, prior_mean).tolist()
    reliabilities = dict(zip(LABELERS, label_model.reliabilities(polarities).tolist()))
    return SpanClassifier(
        tuple(weights[: len(PII_KINDS)]),
        tuple(weights[len(PII_KINDS) :]),
        reliabilities,
    )


def find_personal_data(
    docs_df: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` for each row, sorted by ``PII_KINDS`` order, then start.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``chance`` and ``certain``. Valid emails, IP addresses, cards and international phone numbers
    are flagged ``certain`` and always reported; they may overlap. The classifier, fitted on
    ``docs_df`` by default, adds spans with probability >= 0.5 unless another span contains them.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows and null ids
    pass through. Other columns are ignored, and empty input returns no rows.
    """
    spans = _detect_spans(text_or_empty(), classifier or fit_span_classifier(docs_df))
    return docs_df.select("doc_id", evaluate_once(spans, "spans"))


def redact(docs_df: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace each span reported by ``find_personal_data`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged under the first span's tag. All rows, all other columns and null
    texts are preserved.
    """
    text = F.col("text")
    redacted = let(
        _detect_spans(text_or_empty(), classifier or fit_span_classifier(docs_df)),
        lambda spans: F.when(
            F.size(spans) > 0, _replace_spans_with_tags(text, spans)
        ).otherwise(text),
    )
    packed_df = pack_rows(docs_df, evaluate_once(redacted, "redacted"))
    return packed_df.select(
        F.col("row").withField("text", F.col("redacted")).alias("row")
    ).select("row.*")


def _find_candidate_spans(text: Column) -> Column:
    """Return the matches of every PII kind, with their offsets and labeler votes."""
    matches_by_kind = F.array(
        *[_find_matches_of_kind(kind, text) for kind in PII_KINDS]
    )
    return F.flatten(F.array_compact(matches_by_kind))


def _find_matches_of_kind(kind: PiiKind, text: Column) -> Column:
    """Return the candidate spans of one PII kind, or null if there are none.

    Offsets are derived from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            def to_struct(is_valid: Column, left_context: Column) -> Column:
                return F.struct(
                    F.lit(PII_KINDS.index(kind)).alias("kind"),
                    (end - F.length(matches[i])).alias("start"),
                    end.alias("end"),
                    (F.lit(kind.certain) & is_valid).alias("certain"),
                    kind.evidence(matches[i], is_valid, left_context).alias("evidence"),
                )

            context = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            return let_both(kind.is_valid(matches[i]), context, to_struct)

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, kind.pattern)
        return F.when(
            F.size(matches) > 0,
            let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return F.when(
        text.rlike(kind.needs), let(find_matches(text, kind.pattern), locate_matches)
    )


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    kind_names = [kind.name for kind in PII_KINDS]

    def score_span(span: Column) -> Column:
        return F.struct(
            F.lit(kind_names)[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            classifier.chance(span).alias("chance"),
            span["certain"].alias("certain"),
        )

    def drop_contained_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    accepted_spans = F.filter(
        F.transform(_find_candidate_spans(text), score_span),
        lambda s: s["certain"] | (s["chance"] >= 0.5),
    )
    return _sort_array_by(
        _sweep_spans(accepted_spans, drop_contained_spans),
        lambda span: [F.array_position(F.lit(kind_names), span["kind"]), span["start"]],
    )


def _replace_spans_with_tags(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with the tag for its kind.

    Slices fixed-width UTF-32 bytes, because each string slice takes time linear in the text length.
    """

    def rewrite_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to keep the slice intact.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")

        def build_tagged_segment(span: Column, i: Column) -> Column:
            tag = F.format_string("[%s]", F.upper(span["kind"]))
            segment = F.concat(slice_text(max_ends[i], span["start"]), tag)
            return F.when(span["start"] >= max_ends[i], segment)

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat_ws("", F.transform(sorted_spans, build_tagged_segment), suffix)

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: _sweep_spans(
            spans,
            lambda sorted_spans, max_ends: rewrite_text(utf32, sorted_spans, max_ends),
        ),
    )


def _sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Sort the spans by start offset and return ``func(sorted_spans, max_ends)``.

    ``max_ends[i]`` is the largest end offset among the first ``i`` spans, or 0 when ``i`` is 0.
    """

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return let(max_ends, lambda bound_ends: func(sorted_spans, bound_ends))

    return let(
        _sort_array_by(spans, lambda s: [s["start"], -s["end"], ~s["certain"]]),
        apply_with_max_ends,
    )


def _sort_array_by(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(items, lambda item: F.struct(*key(item), item.alias("item")))
    return F.sort_array(keyed)["item"]
