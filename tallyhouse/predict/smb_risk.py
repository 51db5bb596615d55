"""Labeled examples for SMB scoring: activation at enrolment, and churn as of a given day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import coalesce_false, total
from tallyhouse.functions.times import day_of, days_between, timestamp_ntz_lit
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.predict.scoring import Backtest, PredictionTask

ACTIVATION_TASK = PredictionTask(
    "activation",
    subject=("smb_id",),
    outcome="activated",
    probability="activation_probability",
    features=("channel", "industry", "size_tier", "has_lead", "log_lead_days"),
)
CHURN_TASK = PredictionTask(
    "churn",
    subject=("smb_id",),
    outcome="went_idle",
    probability="churn_probability",
    features=(
        "channel",
        "size_tier",
        "is_closed",
        "log_tenure",
        "log_captures",
        "capture_silence",
        "invoice_silence",
        "log_invoices_missed",
        "failure_share",
    ),
)

ACTIVATION_BACKTEST = Backtest(date(2025, 11, 1), date(2026, 3, 14))
ACTIVATION_WINDOW = timedelta(days=14)


def build_activation_examples(
    smbs: DataFrame, backtest: Backtest = ACTIVATION_BACKTEST
) -> DataFrame:
    """Build enrolment-time features for ``attributed_smbs``, labeled by activation in the window."""
    deadline = F.col("enrolled_at") + ACTIVATION_WINDOW
    has_lead = coalesce_false(F.col("acquired_at") <= F.col("enrolled_at"))
    return smbs.withColumns(
        {
            "channel": F.when(has_lead, F.trim("channel")),
            "industry": F.trim("industry"),
            "size_tier": F.lower("size_tier"),
            "has_lead": has_lead,
            "log_lead_days": F.when(
                has_lead, F.log1p(days_between("acquired_at", "enrolled_at"))
            ),
            "activated": coalesce_false(F.col("activated_at") <= deadline),
            "to_learn": deadline < timestamp_ntz_lit(backtest.first_day),
            "to_score": backtest.scores("enrolled_at"),
        }
    )


def build_churn_examples(
    smbs: DataFrame,
    invoices: DataFrame,
    events: DataFrame,
    scoring_day: date,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Build start-of-day features for transacting ``attributed_smbs``, labeled by later inactivity.

    Training snapshots are one idle period apart and go back to the start of the calendar. Their
    labels are all known by ``scoring_day``. As in the churn backfill, events are raw and event
    types are matched exactly.
    """
    period_days = params.idle_days
    history_days = max((scoring_day - params.calendar_start).days, 1)
    snapshot_dates = [
        scoring_day - timedelta(days=offset)
        for offset in range(0, history_days, period_days)
    ]
    snapshot = F.col("snapshot")
    invoice_recency = F.coalesce("days_since_invoice", F.lit(period_days)) / period_days
    return (
        _compute_snapshot_activity(snapshot_dates, period_days, invoices, events)
        .filter("captures > 0")
        .join(smbs, "smb_id")
        .filter(day_of("activated_at") < snapshot)
        .withColumns(
            {
                "channel": F.when(day_of("acquired_at") < snapshot, F.trim("channel")),
                "size_tier": F.lower("size_tier"),
                "is_closed": coalesce_false(day_of("churned_at") < snapshot),
                "log_tenure": F.log(
                    days_between("activated_at", snapshot) / period_days
                ),
                "log_captures": F.log("captures"),
                "capture_silence": F.col("days_since_capture") / period_days,
                "invoice_silence": invoice_recency,
                # Expected number of invoices since the last one, at the SMB's usual rate.
                "log_invoices_missed": F.log1p(F.col("invoices") * invoice_recency),
                "failure_share": F.expr("failures / (failures + captures)"),
                "to_learn": snapshot < scoring_day,
                "to_score": snapshot == scoring_day,
            }
        )
    )


def _compute_snapshot_activity(
    snapshot_dates: list[date], period_days: int, invoices: DataFrame, events: DataFrame
) -> DataFrame:
    """Aggregate prior-period activity per SMB and snapshot, and flag inactivity in the next period."""
    daily_activity = (
        union_by_name(
            [
                events.select("smb_id", day_of("event_ts").alias("day"), "event_type"),
                invoices.selectExpr(
                    "smb_id", "date(invoice_sent_at) AS day", "1 AS sent"
                ),
            ]
        )
        .filter(is_type("captured", "declined", "expired") | F.isnotnull("sent"))
        .groupBy("smb_id", "day")
        .agg(
            F.count_if(is_type("captured")).alias("captures"),
            F.count_if(is_type("declined", "expired")).alias("failures"),
            F.count("sent").alias("invoices"),
        )
    )
    days_ago = F.datediff("snapshot", "day")
    is_past = days_ago > 0
    return (
        daily_activity.withColumn("snapshot", F.explode(F.lit(snapshot_dates)))
        .filter(days_ago.between(1 - period_days, period_days))
        .groupBy("smb_id", "snapshot")
        .agg(
            *[
                total(F.when(is_past, F.col(c))).alias(c)
                for c in ("captures", "failures", "invoices")
            ],
            F.min(F.when(is_past & (F.col("captures") > 0), days_ago)).alias(
                "days_since_capture"
            ),
            F.min(F.when(is_past & (F.col("invoices") > 0), days_ago)).alias(
                "days_since_invoice"
            ),
            (total(F.when(~is_past, F.col("captures"))) == 0).alias("went_idle"),
        )
    )
