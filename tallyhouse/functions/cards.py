"""Column expressions for card events: milestones, status, network and fee validation rules.

Event type comparisons are case-sensitive. Staging lowercases the types, so staged events match
regardless of their original case.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import FEE_TOTAL_TYPE, rounded_ratio
from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.params import Params

# Maps each event type to the column holding the timestamp of a card's first event of that type.
MILESTONES = {
    "vc_issued": "issued_at",
    "authorized": "authorized_at",
    "captured": "captured_at",
    "declined": "declined_at",
    "expired": "expired_at",
    "reissued": "reissued_at",
    "chargeback": "chargeback_at",
}

# Original cards start with 'vc_issued'; replacements for expired cards start with 'reissued'.
ISSUANCE_EVENT_TYPES = ("vc_issued", "reissued")

NETWORKS = ("visa", "mastercard")
BASIS_POINT = Decimal("0.0001")


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def value_if_type(event_type: str, column: str) -> Column:
    """Return the column's value for events of the given type, and null otherwise."""
    return F.when(is_type(event_type), F.col(column))


def first_event_time(event_type: str) -> Column:
    """Aggregate function: return the earliest timestamp of the given event type."""
    return F.min(value_if_type(event_type, "event_ts"))


def milestone_times() -> list[Column]:
    """Return one aggregate expression per milestone, giving its earliest timestamp."""
    return [
        first_event_time(event_type).alias(name)
        for event_type, name in MILESTONES.items()
    ]


def card_start() -> Column:
    return F.coalesce("issued_at", "reissued_at")


def card_status() -> Column:
    """Derive a card's status from its highest-precedence milestone, regardless of event order."""
    return (
        F.when(F.isnotnull("chargeback_at"), "chargebacked")
        .when(F.isnotnull("captured_at"), "captured")
        .when(F.isnotnull("expired_at"), "expired")
        .when(F.isnotnull("declined_at"), "declined")
        .when(F.isnotnull("issued_at"), "in_flight")
        .when(F.isnotnull("reissued_at"), "in_flight_post_reissue")
        .otherwise("unknown_orphan")
    )


def is_first_time_success() -> Column:
    return F.isnotnull("captured_at") & F.isnull("reissued_at")


def card_network() -> Column:
    """Derive a deterministic placeholder network from the card ID hash, as events do not log one."""
    is_even = F.substring(F.md5("virtual_card_id"), 8, 1).isin(*"02468ace")
    return F.when(is_even, NETWORKS[0]).otherwise(NETWORKS[1])


def fee_at_rate(amount: Column, rate_bps: Column) -> Column:
    """Compute the interchange fee on an amount, rounded half away from zero to four decimals."""
    return (amount * rate_bps * F.lit(BASIS_POINT)).cast(FEE_TOTAL_TYPE)


def exceeds_fee_limit(fee: Column, params: Params) -> Column:
    return fee > F.col("amount") * F.lit(params.max_fee_ratio)


def has_mis_scaled_fee(params: Params) -> Column:
    """Check whether an event is a capture with an implausibly large fee."""
    exceeds_limit = exceeds_fee_limit(F.col("interchange_fee"), params)
    return is_type("captured") & (F.col("amount") > 0) & exceeds_limit


def rescale_fee(fee: Column, params: Params) -> Column:
    return rounded_ratio(fee, F.lit(params.fee_scale_error), precision=12, places=4)


def corrected_fee(params: Params) -> Column:
    """Return the event's fee, rescaled once if it is mis-scaled."""
    fee = F.col("interchange_fee")
    return F.when(has_mis_scaled_fee(params), rescale_fee(fee, params)).otherwise(fee)


def is_outside_time_window(params: Params) -> Column:
    """Check whether an event's timestamp is outside the valid range. Chargebacks are exempt."""
    bounds = timestamp_ntz_lit(params.earliest_event), timestamp_ntz_lit(
        params.latest_event
    )
    return ~is_type("chargeback") & ~F.col("event_ts").between(*bounds)


def lacks_issuance() -> Column:
    """Aggregate function: check whether a card has no issuance. Null if all event types are null."""
    return ~F.bool_or(is_type(*ISSUANCE_EVENT_TYPES))
