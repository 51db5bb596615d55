"""Reporting dates and business thresholds shared by all jobs."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Configuration for one run. No job reads the system clock, so results are reproducible."""

    # The last day that reports cover, and the end date for the tenure of open accounts.
    as_of: date = date(2026, 3, 31)
    today: date = date(2026, 3, 31)

    # Inclusive range of the date dimension. Daily and monthly reports share its start date.
    calendar_start: date = date(2024, 10, 1)
    calendar_end: date = date(2027, 12, 31)

    # Months since enrolment: stored in the mart, shown in the matrix, and tracked as a trend.
    retention_months: int = 17
    retention_matrix_months: int = 12
    retention_trend_month: int = 3

    # Lifetime value projects revenue to the horizon, capped at this multiple of revenue to date.
    ltv_horizon_months: int = 24
    ltv_cap: Decimal = Decimal(2)
    days_per_month: int = 30

    # Partial payment tolerance as a fraction of the invoice, and the slow reconciliation threshold.
    partial_tolerance: Decimal = Decimal("0.02")
    slow_hours: int = 96

    # A fee above this fraction of the captured amount is treated as overstated by this factor.
    max_fee_ratio: Decimal = Decimal("0.10")
    fee_scale_error: int = 100

    # A synthetic issuance event precedes its card's first event by this much and has this id prefix.
    substitute_lead_minutes: int = 1
    substitute_id_prefix: str = "fixevt_"

    # An SMB has churned after this many days without a capture.
    idle_days: int = 60

    # Fallback interchange rate for a network and industry missing from the rate card.
    default_rate_bps: int = 250

    # Target percentage of original cards captured without a replacement.
    success_target_pct: int = 78

    # Data quality thresholds: the valid event date range and expected row counts.
    earliest_event: date = date(2024, 10, 1)
    latest_event: date = date(2026, 5, 1)
    min_smbs: int = 4_800
    max_smbs: int = 5_100
    min_events: int = 100_001

    def __post_init__(self) -> None:
        if self.calendar_start > min(self.calendar_end, self.as_of):
            raise ValueError("calendar_start must not be after calendar_end or as_of")
        if self.fee_scale_error < 10 or self.max_fee_ratio <= 0:
            raise ValueError(
                "fee_scale_error must be at least 10 and max_fee_ratio above 0"
            )
        if self.idle_days < 1:
            raise ValueError("idle_days must be at least 1")

    @property
    def ltv_horizon_days(self) -> int:
        return self.ltv_horizon_months * self.days_per_month


DEFAULT_PARAMS = Params()
