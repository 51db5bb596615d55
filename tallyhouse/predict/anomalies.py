"""Peer-group anomaly detection, to catch defects that no rule-based check covers.

Each measure is asinh-transformed and given a robust z-score: its distance from the peer group's
median, divided by the group's spread. Both statistics use percentiles, so outliers do not skew them.
Every observation is scored: a small group's baseline is shrunk towards the measure's global one.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.functions.numbers import coalesce_zero, percent
from tallyhouse.functions.times import day_of, hours_between
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.ordering import order_rows, row_number
from tallyhouse.operators.percentiles import MEDIAN, percentile, with_ranks
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint, scratch_table, run_concurrently
from tallyhouse.warehouse.dimensions import industry_days, with_smb_attributes

PEER_GROUP_KEYS = ("measure", "peer_group")

# Minimum absolute robust z-score for an observation to be reported.
ANOMALY_SCORE_THRESHOLD = 5.0

# Weight of the global baseline in each group, in pseudo-observations. A median is stable with few
# samples. The spread needs many, since in a small group one outlier is itself the 95th percentile.
CENTRE_PRIOR, SPREAD_PRIOR = 3, 30

# In a normal distribution, the 5th and 95th percentiles are this many standard deviations apart.
LOW = Decimal("0.05")
HIGH = Decimal("0.95")
DEVIATIONS_APART = 3.29

# Values are bucketed into bins about 1% wide, limiting cardinality to a few thousand.
BINS_PER_UNIT = 100

# Minimum spread per measure, in bins, for groups with near-zero variance. Rates are rule-based and
# vary little; amounts, delays and small counts vary widely even in valid data.
MIN_SPREAD = {
    "fee_bps": 5,
    "pct_of_invoice": 5,
    "pct_of_usual_volume": 10,
    "issued_amount": 25,
    "hours_after_invoice": 25,
    "card_events": 25,
}

# A day is compared with the same weekday in this many weeks on either side.
NEIGHBOURING_WEEKS = 3

# Events arrive in clusters of about this size, which inflates the variance of their counts.
EVENTS_PER_PAYMENT = 3


def detect_payment_anomalies(
    events: DataFrame,
    invoices: DataFrame,
    smbs: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Return all anomalous events, cards and days, ranked by severity.

    Baseline estimation and ranking each scan every measure, so inputs that need a shuffle are
    checkpointed first.
    """
    invoice_details = invoices.select("invoice_id", "invoice_amount", "invoice_sent_at")
    enriched_events = lookup(
        with_smb_attributes(events, smbs, "industry", "size_tier"),
        invoice_details,
        "invoice_id",
    ).drop(
        "invoice_id", "smb_id", "virtual_card_id", "decline_reason", "chargeback_reason"
    )
    count_measures = union_by_name(
        [compute_card_measures(events), compute_daily_measures(events, smbs, params)]
    )
    enriched_events, count_measures = run_concurrently(
        events.sparkSession,
        partial(checkpoint, enriched_events),
        partial(checkpoint, count_measures),
    )
    return rank_anomalies(
        union_by_name([compute_event_measures(enriched_events), count_measures])
    )


def compute_event_measures(events: DataFrame) -> DataFrame:
    """Compute fee rate, amount and timing measures for events with invoice and SMB columns joined."""
    amount = F.col("amount")
    event_type = F.col("event_type")
    fee_bps = F.when(
        is_type("captured"), 100 * percent(F.col("interchange_fee"), amount)
    )
    issued_amount = F.when(is_type("vc_issued"), amount)
    measures = F.array(
        _measure_struct("fee_bps", fee_bps, "industry"),
        _measure_struct("issued_amount", issued_amount, "industry", "size_tier"),
        _measure_struct(
            "pct_of_invoice", percent(amount, F.col("invoice_amount")), event_type
        ),
        _measure_struct(
            "hours_after_invoice",
            hours_between("invoice_sent_at", "event_ts"),
            event_type,
        ),
    )
    return events.select(
        *_subject_columns("event", F.col("event_id"), day_of("event_ts")),
        F.inline(measures),
    ).filter(F.isnotnull("observed"))


def compute_card_measures(events: DataFrame) -> DataFrame:
    """Count events per card to detect retry storms."""
    return (
        events.filter(F.isnotnull("virtual_card_id"))
        .groupBy("virtual_card_id")
        .agg(
            F.min("event_ts").alias("first_ts"),
            _measure_struct("card_events", F.count("*")).alias("m"),
        )
        .select(
            *_subject_columns("card", F.col("virtual_card_id"), day_of("first_ts")),
            "m.*",
        )
    )


def compute_daily_measures(
    events: DataFrame, smbs: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each industry's daily event count as a percentage of its rolling same-weekday baseline.

    Days without events are included so that outages are detected. Add-one smoothing keeps the
    percentage defined for every day. ``noise`` accounts for the sampling variance of small counts.
    """
    smb_daily_counts = events.groupBy("smb_id", day_of("event_ts").alias("day")).count()
    counts = with_smb_attributes(smb_daily_counts, smbs, "industry")
    date_spine = industry_days(smbs, params.calendar_start, params.as_of).toDF(
        "industry", "day"
    )
    weekday_window = (
        Window.partitionBy("industry", F.weekday("day"))
        .orderBy("day")
        .rowsBetween(-NEIGHBOURING_WEEKS, NEIGHBOURING_WEEKS)
    )
    median = F.col("nearby")[F.floor(F.size("nearby") / 2)]
    # Measure increases against the second-highest count, so a day next to a long dip is not a spike.
    baseline = F.greatest(
        median, F.least("events", F.try_element_at("nearby", F.lit(-2)))
    )
    volume = _measure_struct(
        "pct_of_usual_volume", percent(F.col("events") + 1, baseline + 1), "industry"
    )
    noise = BINS_PER_UNIT * F.sqrt(
        EVENTS_PER_PAYMENT / ((F.col("events") + baseline) / 2 + 1)
    )
    return (
        union_by_name([counts, date_spine.withColumn("count", F.lit(0))])
        .filter(F.col("day").between(params.calendar_start, params.as_of))
        .groupBy("industry", "day")
        .agg(F.sum("count").alias("events"))
        .withColumn(
            "nearby", F.sort_array(F.collect_list("events").over(weekday_window))
        )
        .withColumns({"volume": volume, "noise": noise})
        .select(
            *_subject_columns("day", F.col("day").cast("string"), F.col("day")),
            "volume.*",
            "noise",
        )
    )


def rank_anomalies(observations: DataFrame) -> DataFrame:
    """Estimate each peer group's baseline and rank the outliers by absolute score."""
    bin_index = F.rint(F.asinh("observed") * BINS_PER_UNIT).cast("int")
    binned = observations.withColumn("step", bin_index)
    baselines = _compute_baselines(
        scratch_table(binned.groupBy(*PEER_GROUP_KEYS, "step").count())
    )
    noise = coalesce_zero("noise") if "noise" in observations.columns else F.lit(0)
    outliers = checkpoint(
        lookup(binned, scratch_table(baselines), *PEER_GROUP_KEYS)
        .select(
            *observations.drop("noise").columns,
            F.sinh(F.col("centre") / BINS_PER_UNIT).alias("typical"),
            "peers",
            ((F.col("step") - F.col("centre")) / F.greatest("spread", noise)).alias(
                "score"
            ),
        )
        .filter(F.abs("score") >= ANOMALY_SCORE_THRESHOLD)
        .withColumn("worst_first", -F.abs("score"))
    )
    ranked = order_rows(outliers, ["worst_first", *PEER_GROUP_KEYS, "subject_id"])
    return ranked.with_running(anomaly_rank=row_number()).rows().drop("worst_first")


def _compute_baselines(histogram: DataFrame) -> DataFrame:
    """Compute each peer group's ``centre`` and ``spread``, shrunk towards the measure's global values."""

    def compute_stats(*keys: str) -> DataFrame:
        spread = (percentile("step", HIGH) - percentile("step", LOW)) / DEVIATIONS_APART
        min_spread = F.map_from_arrays(
            F.lit(list(MIN_SPREAD)), F.lit(list(MIN_SPREAD.values()))
        )
        return (
            with_ranks(
                histogram.groupBy(*keys, "step").agg(bin_count.alias("n")),
                keys,
                "step",
                "n",
            )
            .groupBy(*keys)
            .agg(
                F.sum("n").alias("peers"),
                percentile("step", MEDIAN).cast("double").alias("centre"),
                F.log(F.greatest(spread, min_spread[F.col("measure")])).alias(
                    "log_spread"
                ),
            )
        )

    def shrink_to_global(name: str, prior_weight: int) -> Column:
        return F.expr(
            f"(peers * {name} + {prior_weight} * whole.{name}) / (peers + {prior_weight})"
        )

    bin_count = F.sum("count")
    global_stats = compute_stats("measure").select(
        "measure", F.struct("centre", "log_spread").alias("whole")
    )
    return lookup(compute_stats(*PEER_GROUP_KEYS), global_stats, "measure").select(
        *PEER_GROUP_KEYS,
        "peers",
        shrink_to_global("centre", CENTRE_PRIOR).alias("centre"),
        F.exp(shrink_to_global("log_spread", SPREAD_PRIOR)).alias("spread"),
    )


def _subject_columns(
    subject_type: str, subject_id: Column, day: Column
) -> list[Column]:
    return [
        F.lit(subject_type).alias("subject_type"),
        subject_id.alias("subject_id"),
        day.alias("date_key"),
    ]


def _measure_struct(
    name: str, observed: Column, *peer_group_cols: Column | str
) -> Column:
    return F.struct(
        F.lit(name).alias("measure"),
        F.concat_ws(" / ", *peer_group_cols).alias("peer_group"),
        observed.cast("double").alias("observed"),
    )
