"""Job entry points that each run one analysis on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    accounts,
    acquisition,
    cards,
    fees,
    journeys,
    receipts,
    receivables,
    rings,
    survival,
    tie_out,
    volume,
)
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import open_table, publish
from tallyhouse.warehouse.models import Warehouse


def price_interchange(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Price every capture from the rate card, falling back to a default rate if none is listed."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return fees.price_interchange(
        warehouse.stg_payment_events,
        warehouse.stg_smbs,
        warehouse.stg_interchange_rates,
        params,
    )


def interchange_fee_audit(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Check each stored fee against the rates on its capture date and infer the card network."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return fees.interchange_fee_audit(
        warehouse.stg_payment_events,
        warehouse.stg_smbs,
        warehouse.stg_interchange_rates,
        params,
    )


def daily_payment_volume(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute daily and trailing 28-day metrics per industry: captures, value, fees, active SMBs."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return volume.daily_payment_volume(
        warehouse.stg_payment_events, warehouse.stg_smbs, params
    )


def revenue_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube of invoice count, value and revenue by month, industry, state and tier."""
    warehouse = Warehouse.at(spark, input_dir)
    cube = volume.revenue_cube(
        warehouse.stg_invoices, warehouse.stg_payment_events, warehouse.stg_smbs
    )
    return publish(cube, output_dir, "revenue_cube")


def approx_payer_reach(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct payers per industry from persisted summaries.

    Later runs may include new, late-arriving or already processed invoices. Each is counted once.
    """
    warehouse = Warehouse.at(spark, input_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    processed = open_table(spark, output_dir, "payer_summaries_counted")
    summaries = open_table(spark, output_dir, "payer_summaries")
    volume.update_payer_summaries(
        summaries, processed, warehouse.stg_invoices, warehouse.stg_smbs
    )
    return volume.estimate_payer_reach(summaries.read())


def failure_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down decline and chargeback reasons by month and industry."""
    warehouse = Warehouse.at(spark, input_dir)
    return cards.failure_reasons(warehouse.stg_payment_events, warehouse.stg_smbs)


def reissue_recovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the value recovered after card expiry, by number of replacement cards."""
    warehouse = Warehouse.at(spark, input_dir)
    return cards.reissue_recovery(warehouse.stg_invoices, warehouse.stg_payment_events)


def success_rate_limits(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Flag significant deviations from the first-time success target, per SMB and month."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return cards.success_rate_limits(
        warehouse.fct_payment_lifecycle, warehouse.stg_smbs, params
    )


def chargeback_vintages(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute chargeback rates by capture month at equal ages, to avoid understating recent months."""
    return cards.chargeback_vintages(
        Warehouse.at(spark, input_dir).stg_payment_events, params
    )


def approx_capture_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 hours to capture, by month and industry."""
    return cards.approx_capture_hours(Warehouse.at(spark, input_dir).cards_with_dims)


def payment_paths(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize invoices' card event sequences by frequency and duration."""
    warehouse = Warehouse.at(spark, input_dir)
    return journeys.payment_paths(warehouse.stg_invoices, warehouse.stg_payment_events)


def capture_odds_by_state(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate the probability that an invoice is eventually captured, given its latest event."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return journeys.capture_odds_by_state(
        warehouse.stg_invoices, warehouse.stg_payment_events, warehouse.stg_smbs, params
    )


def three_way_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find invoices whose invoiced, captured and booked amounts do not match."""
    warehouse = Warehouse.at(spark, input_dir)
    return receivables.three_way_match(
        warehouse.stg_invoices,
        warehouse.stg_payment_events,
        warehouse.stg_reconciliations,
    )


def receivables_aging(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Group unpaid invoices into aging buckets at each month end."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return receivables.receivables_aging(
        warehouse.stg_invoices, warehouse.stg_payment_events, params
    )


def unreconciled_backlog(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the daily backlog of captured invoices that have no matching ledger entry yet."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return receivables.unreconciled_backlog(
        warehouse.paid_invoices, warehouse.stg_reconciliations, params
    )


def reconciliation_delays(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute the distribution of capture-to-reconciliation time per source system and size tier."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return receivables.reconciliation_delays(
        warehouse.paid_invoices,
        warehouse.stg_reconciliations,
        warehouse.stg_smbs,
        params,
    )


def activation_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the SMB funnel from enrolment to first captured payment, by channel and cohort."""
    warehouse = Warehouse.at(spark, input_dir)
    return acquisition.activation_funnel(
        warehouse.attributed_smbs, warehouse.stg_invoices, warehouse.stg_payment_events
    )


def campaign_economics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute actual spend, wasted spend and revenue for each acquisition campaign."""
    warehouse = Warehouse.at(spark, input_dir)
    return acquisition.campaign_economics(
        warehouse.attributed_smbs, warehouse.stg_acquisitions, warehouse.paid_invoices
    )


def cac_payback(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Find the date on which each channel's cohort pays back its acquisition cost."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return acquisition.cac_payback(
        warehouse.attributed_smbs,
        warehouse.stg_invoices,
        warehouse.stg_payment_events,
        params,
    )


def retention_mix_effect(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Check whether a shift in channel and SMB size mix explains declining three-month retention."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return acquisition.retention_mix_effect(
        warehouse.attributed_smbs, warehouse.paid_invoices, params
    )


def smb_growth_accounting(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count new, retained, returning and lapsed SMBs per month."""
    return accounts.smb_growth_accounting(
        Warehouse.at(spark, input_dir).paid_invoices, params
    )


def smb_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each SMB's volume, revenue and chargebacks, ranked to show revenue concentration."""
    warehouse = Warehouse.at(spark, input_dir)
    return accounts.smb_scorecard(
        warehouse.stg_smbs, warehouse.stg_invoices, warehouse.stg_payment_events
    )


def churn_survival(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute survival curves of transacting SMBs per channel, using the 60-day churn rule."""
    return survival.churn_survival(
        _load_lifetimes(Warehouse.at(spark, input_dir, params))
    )


def survival_ltv(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate lifetime value per channel from survival curves instead of the capped linear model."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return survival.survival_ltv(
        _load_lifetimes(warehouse), warehouse.attributed_smbs, params
    )


def churn_hazard_ratios(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate churn hazard ratios for channel, size and enrolment date, each adjusted for the rest."""
    return survival.churn_hazard_ratios(
        _load_lifetimes(Warehouse.at(spark, input_dir, params)), params
    )


def chargeback_rings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of SMBs and payers linked by chargebacks."""
    warehouse = Warehouse.at(spark, input_dir)
    return rings.chargeback_rings(warehouse.stg_invoices, warehouse.stg_payment_events)


def _load_lifetimes(warehouse: Warehouse) -> DataFrame:
    return survival.build_lifetimes(
        warehouse.attributed_smbs, warehouse.raw[EVENTS], warehouse.params
    )


def revenue_tie_out(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile all captured fees with the card and channel marts, and explain the differences."""
    warehouse = Warehouse.at(spark, input_dir)
    return tie_out.revenue_tie_out(
        warehouse.stg_payment_events,
        warehouse.stg_invoices,
        warehouse.stg_smbs,
        warehouse.stg_acquisitions,
    )


def match_unlinked_receipts(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Propose an invoice for each unlinked ledger entry, matching on amount and time."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return receipts.match_unlinked_receipts(
        warehouse.stg_reconciliations,
        warehouse.stg_invoices,
        warehouse.stg_payment_events,
        params,
    )
