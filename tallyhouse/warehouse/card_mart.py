"""Card mart: virtual card performance by issue month, industry and network."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import card_network, card_start
from tallyhouse.functions.numbers import rounded_percent, rounded_ratio
from tallyhouse.functions.times import MICROS_PER_HOUR, micros_between, month_of
from tallyhouse.operators.percentiles import MEDIAN, exact_percentiles
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.dimensions import join_known_smbs

SEGMENT_KEYS = ("issue_month", "industry", "card_network")
FAILURE_STATUSES = ("declined", "expired", "chargebacked")


def issue_month() -> Column:
    return month_of(card_start())


def cards_with_dims(
    cards: DataFrame, smbs: DataFrame, network: Column | None = None
) -> DataFrame:
    """Return cards with a start time and a known SMB, adding segment keys and time to capture.

    Pass ``network`` if the actual network is known; otherwise it is derived from the card ID's hash.
    """
    return join_known_smbs(
        cards.filter(card_start().isNotNull()), smbs, "industry"
    ).select(
        "virtual_card_id",
        "smb_id",
        issue_month().alias("issue_month"),
        "industry",
        (card_network() if network is None else network).alias("card_network"),
        "is_reissued_vc",
        "invoice_had_reissue",
        "was_first_time_success",
        "final_status",
        "amount",
        "interchange_fee",
        micros_between(card_start(), "captured_at").alias("capture_micros"),
    )


def checkpoint_cards(cards: DataFrame) -> DataFrame:
    """Checkpoint the ``cards_with_dims`` columns the mart needs, to avoid costly recomputation."""
    return checkpoint(cards.drop("virtual_card_id", "smb_id"))


def card_totals(cards: DataFrame) -> DataFrame:
    """Aggregate ``cards_with_dims`` into the mart's additive measures, enough for most reports."""
    is_original = ~F.col("is_reissued_vc")
    status = F.col("final_status")
    captured_amount = F.when(status == "captured", F.col("amount"))
    captured_fee = F.when(status == "captured", F.col("interchange_fee"))
    return cards.groupBy(*SEGMENT_KEYS).agg(
        F.count("*").alias("total_vcs"),
        F.count_if(is_original).alias("original_vcs"),
        F.count_if("is_reissued_vc").alias("reissued_vcs"),
        F.count_if("was_first_time_success").alias("first_time_successes"),
        *[
            F.count_if(status == failure).alias(f"{failure}_count")
            for failure in FAILURE_STATUSES
        ],
        F.count_if(is_original & F.col("invoice_had_reissue")).alias("replaced_vcs"),
        F.count("capture_micros").alias("timed_vcs"),
        F.sum(F.col("capture_micros").cast("decimal(20,0)")).alias("capture_micros"),
        F.count(captured_amount).alias("priced_vcs"),
        F.sum(captured_amount).alias("gmv_captured"),
        F.sum(captured_fee).alias("total_interchange_fees"),
    )


def mart_virtual_card_lifecycle(cards: DataFrame) -> DataFrame:
    """Compute success, reissue, capture time and GMV metrics per segment from ``cards_with_dims``.

    Rates use original cards as the denominator. A charged-back card counts as a success and towards
    capture time, but not towards GMV or fees. The input is scanned twice, for totals and the median.
    """
    # Joining on one struct lets Spark skip the median for any query that does not select it.
    segment = F.struct(*SEGMENT_KEYS)
    capture_time_counts = cards.groupBy(
        segment.alias("segment"), "capture_micros"
    ).count()
    medians = exact_percentiles(
        capture_time_counts, ["segment"], "capture_micros", "count", {"median": MEDIAN}
    )
    original_count = F.col("original_vcs")
    micros_per_hour = F.lit(MICROS_PER_HOUR).cast("decimal(10,0)")
    success_rate = rounded_percent(F.col("first_time_successes"), original_count)
    mean_hours = rounded_ratio(
        F.col("capture_micros"), F.col("timed_vcs") * micros_per_hour, precision=12
    )
    mean_amount = rounded_ratio(
        F.col("gmv_captured"), F.col("priced_vcs"), precision=12
    )
    return (
        card_totals(cards)
        .join(medians, segment == F.col("segment"), "left")
        .select(
            *SEGMENT_KEYS,
            "total_vcs",
            "original_vcs",
            "reissued_vcs",
            "first_time_successes",
            success_rate.alias("first_time_success_rate_pct"),
            *[f"{failure}_count" for failure in FAILURE_STATUSES],
            rounded_percent(F.col("replaced_vcs"), original_count).alias(
                "reissue_rate_pct"
            ),
            mean_hours.alias("avg_hours_to_capture"),
            rounded_ratio(F.col("median"), micros_per_hour, precision=12).alias(
                "median_hours_to_capture"
            ),
            "gmv_captured",
            "total_interchange_fees",
            mean_amount.alias("avg_captured_amount"),
        )
    )
