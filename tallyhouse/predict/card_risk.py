"""Features and labels for the card models: first-time success at issuance, chargeback at capture.

All features are point-in-time correct as of the card's ``moment``. Training examples are limited to
cards whose outcome window closed before the backtest starts, and are labelled as of that cutoff.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import first_event_time, is_type
from tallyhouse.functions.numbers import coalesce_false, coalesce_zero
from tallyhouse.functions.times import day_of, timestamp_ntz_lit
from tallyhouse.operators.grouping import aggregate_by_hashed_key
from tallyhouse.operators.joins import lookup
from tallyhouse.predict.scoring import Backtest, PredictionTask
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.dimensions import with_smb_attributes

CARD_FEATURES = (
    "industry",
    "size_tier",
    "log_amount",
    "smb_id_record",
    "payer_id_record",
)

FIRST_TIME_SUCCESS_TASK = PredictionTask(
    "first_time_success",
    subject=("virtual_card_id", "issued_at"),
    outcome="succeeded",
    probability="success_probability",
    features=(*CARD_FEATURES, "weekday"),
)
CHARGEBACK_TASK = PredictionTask(
    "chargeback",
    subject=("virtual_card_id", "captured_at"),
    outcome="charged_back",
    probability="chargeback_probability",
    features=CARD_FEATURES,
)

SUCCESS_BACKTEST = Backtest(date(2026, 1, 1), date(2026, 3, 14))
CHARGEBACK_BACKTEST = Backtest(date(2025, 10, 1), date(2026, 1, 31))

# Outcome windows: issuance to capture, and capture to chargeback.
CAPTURE_WINDOW = timedelta(days=14)
CHARGEBACK_WINDOW = timedelta(days=60)

# Smoothing pseudo-counts (adverse outcomes, cards) that keep short histories near the base rate.
FAILURE_PRIOR = (2.0, 10.0)
CHARGEBACK_PRIOR = (0.5, 50.0)

# Amounts are normalized by this value, which is also the effective default for a null amount.
TYPICAL_AMOUNT = 3_000


def success_examples(
    events: DataFrame,
    invoices: DataFrame,
    smbs: DataFrame,
    backtest: Backtest = SUCCESS_BACKTEST,
) -> DataFrame:
    """Build examples of original cards at issuance, labelled by whether they were captured."""
    cards = _get_cards_at_event(
        "vc_issued", ("captured", "reissued"), events, invoices, smbs
    )
    cutoff = timestamp_ntz_lit(backtest.first_day)
    window_end = F.col("moment") + CAPTURE_WINDOW
    labelled_at = F.when(~_is_before("reissued", window_end), window_end)
    failed_at = F.when(~_is_before("captured", window_end), labelled_at)
    is_training = (window_end < cutoff) & ~_is_before("reissued", cutoff)
    return _add_history_features(
        cards, labelled_at, failed_at, FAILURE_PRIOR
    ).withColumns(
        {
            "issued_at": F.col("moment"),
            "weekday": F.dayname(day_of("moment")),
            "succeeded": F.when(is_training, _is_before("captured", cutoff)).otherwise(
                F.isnotnull("captured")
            ),
            "to_learn": is_training,
            "to_score": backtest.scores("moment") & F.isnull("reissued"),
        }
    )


def chargeback_examples(
    events: DataFrame,
    invoices: DataFrame,
    smbs: DataFrame,
    backtest: Backtest = CHARGEBACK_BACKTEST,
) -> DataFrame:
    """Build examples of cards at first capture, labelled by whether they were charged back."""
    cards = _get_cards_at_event("captured", ("chargeback",), events, invoices, smbs)
    cutoff = timestamp_ntz_lit(backtest.first_day)
    captured_at = F.col("moment")
    # A chargeback dated before its capture must not leak into the card's own features.
    disputed_at = F.when(
        F.isnotnull("chargeback"), F.greatest("chargeback", captured_at)
    )
    is_training = captured_at + CHARGEBACK_WINDOW < cutoff
    return _add_history_features(
        cards, captured_at, disputed_at, CHARGEBACK_PRIOR
    ).withColumns(
        {
            "captured_at": captured_at,
            "charged_back": F.when(
                is_training, _is_before("chargeback", cutoff)
            ).otherwise(F.isnotnull("chargeback")),
            "to_learn": is_training,
            "to_score": backtest.scores("moment"),
        }
    )


def _is_before(time_col: str, cutoff: Column) -> Column:
    return coalesce_false(F.col(time_col) < cutoff)


def _get_cards_at_event(
    event_type: str,
    other_types: tuple[str, ...],
    events: DataFrame,
    invoices: DataFrame,
    smbs: DataFrame,
) -> DataFrame:
    """Return each card as of its first ``event_type`` event, with each other type's first timestamp."""
    as_of_ts = F.col("event_ts").alias("moment")
    event = F.struct(as_of_ts, "event_id", "invoice_id", "smb_id", "amount")
    first_events = aggregate_by_hashed_key(
        events.filter(
            is_type(event_type, *other_types) & F.isnotnull("virtual_card_id")
        ),
        ["virtual_card_id"],
        F.min(F.when(is_type(event_type), event)).alias("event"),
        *[first_event_time(other_type).alias(other_type) for other_type in other_types],
    )
    cards = first_events.filter(F.isnotnull("event")).select(
        "virtual_card_id", "event.*", *other_types
    )
    payers = invoices.select("invoice_id", "payer_id", "invoice_sent_at")
    cards_with_payer = lookup(cards, payers, "invoice_id")
    is_invoice_sent = F.col("invoice_sent_at") <= F.col("moment")
    is_enrolled = F.col("enrolled_at") <= F.col("moment")
    return checkpoint(
        with_smb_attributes(
            cards_with_payer, smbs, "industry", "size_tier", "enrolled_at"
        ).select(
            "virtual_card_id",
            "moment",
            *other_types,
            "smb_id",
            F.when(is_invoice_sent, F.col("payer_id")).alias("payer_id"),
            F.when(is_enrolled, F.trim("industry")).alias("industry"),
            F.when(is_enrolled, F.lower("size_tier")).alias("size_tier"),
            F.log(F.col("amount") / TYPICAL_AMOUNT).alias("log_amount"),
        )
    )


def _add_history_features(
    cards: DataFrame, counted_at: Column, adverse_at: Column, prior: tuple[float, float]
) -> DataFrame:
    """Add the log ratio of the smoothed adverse outcome rate to the prior rate, per SMB and payer.

    Rates use weekly running totals up to, but excluding, the card's own week. Window partitions
    therefore hold one row per week rather than per card, however large the SMB or payer.
    """
    prior_adverse, prior_cards = prior
    weeks = F.array(
        *[_week_start(ts) for ts in (F.col("moment"), counted_at, adverse_at)]
    )
    features_df = cards.withColumn("week", _week_start(F.col("moment")))
    for entity_key in ("smb_id", "payer_id"):
        entity_window = Window.partitionBy(entity_key).orderBy("week")
        preceding_weeks = entity_window.rowsBetween(Window.unboundedPreceding, -1)
        adverse_count, card_count = (
            coalesce_zero(F.sum(name).over(preceding_weeks))
            for name in ("bad", "counted")
        )
        log_rate_ratio = F.log1p(adverse_count / prior_adverse) - F.log1p(
            card_count / prior_cards
        )
        weekly_history = (
            cards.select(entity_key, F.posexplode(weeks).alias("kind", "week"))
            .dropna()
            .groupBy(entity_key, "week")
            .agg(
                F.expr("count_if(kind = 1) AS counted"),
                F.expr("count_if(kind = 2) AS bad"),
            )
            .select(entity_key, "week", log_rate_ratio.alias(f"{entity_key}_record"))
        )
        features_df = lookup(features_df, weekly_history, entity_key, "week")
    return features_df


def _week_start(ts: Column) -> Column:
    return F.trunc(day_of(ts), "week")
