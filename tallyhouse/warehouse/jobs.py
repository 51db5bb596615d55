"""Jobs that register staging views, publish models, extract feeds or return intermediate results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.sources.files import read_raw
from tallyhouse.sources.schemas import EVENTS, SMBS
from tallyhouse.sources.tables import DuplicateKeyError, publish
from tallyhouse.warehouse import (
    card_fact,
    channel_mart,
    extracts,
    invoice_fact,
    retention_mart,
)
from tallyhouse.warehouse.models import DIMENSIONS_AND_FACTS, MARTS, Warehouse
from tallyhouse.warehouse.reading_order import sort_for_display

log = logging.getLogger(__name__)


def stg_smbs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of cleaned SMBs with their lifecycle status."""
    return _get_view(spark, input_dir, "stg_smbs")


def stg_acquisitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of acquisitions with lowercased channels."""
    return _get_view(spark, input_dir, "stg_acquisitions")


def stg_interchange_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of interchange rates with each rate as a decimal fraction."""
    return _get_view(spark, input_dir, "stg_interchange_rates")


def stg_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of invoices with their payment terms in days."""
    return _get_view(spark, input_dir, "stg_invoices")


def stg_payment_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of card events with lowercased event types."""
    return _get_view(spark, input_dir, "stg_payment_events")


def stg_reconciliations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register a view of reconciliations with lowercased statuses and source systems."""
    return _get_view(spark, input_dir, "stg_reconciliations")


def dim_smb(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the SMB dimension.

    If an SMB has several acquisitions, the rows are returned for inspection but not published.
    """
    warehouse = Warehouse.at(spark, input_dir, params)
    try:
        return _publish(warehouse, "dim_smb", output_dir)
    except DuplicateKeyError as error:
        log.warning("%s", error)
        return warehouse.dim_smb


def fct_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the invoice fact table, unless it contains duplicate invoice IDs."""
    return _publish(Warehouse.at(spark, input_dir, params), "fct_invoices", output_dir)


def fct_payment_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the card fact table, unless it contains duplicate card IDs."""
    return _publish(Warehouse.at(spark, input_dir), "fct_payment_lifecycle", output_dir)


def mart_smb_cohort_retention(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish SMB retention by cohort and months since enrollment."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return _publish(warehouse, "mart_smb_cohort_retention", output_dir)


def mart_virtual_card_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish card success, timing and value metrics by month, industry and network."""
    warehouse = Warehouse.at(spark, input_dir).with_cards_computed()
    return _publish(warehouse, "mart_virtual_card_lifecycle", output_dir)


def mart_channel_unit_economics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish acquisition cost, revenue and lifetime value by channel and cohort."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return _publish(warehouse, "mart_channel_unit_economics", output_dir)


def mart_reconciliation_exceptions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the queue of reconciliation exceptions and return it, oldest first."""
    warehouse = Warehouse.at(spark, input_dir, params)
    return _publish(warehouse, "mart_reconciliation_exceptions", output_dir)


def activated_smbs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the activated SMBs, numbered in order of activation."""
    return extracts.activated_smbs(read_raw(spark, input_dir, SMBS))


def captured_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all capture events, numbered chronologically, as the reconciliation feed."""
    return extracts.captured_events(read_raw(spark, input_dir, EVENTS))


def invoice_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate payment events per invoice ID, including IDs with no matching invoice."""
    return invoice_fact.invoice_outcomes(
        Warehouse.at(spark, input_dir).stg_payment_events
    )


def invoice_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate reconciliations per invoice ID, including IDs with no matching invoice."""
    return invoice_fact.invoice_reconciliation(
        Warehouse.at(spark, input_dir).stg_reconciliations
    )


def card_milestones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each card's earliest timestamp per milestone, with its owner, amounts and reasons."""
    return card_fact.card_milestones(Warehouse.at(spark, input_dir).stg_payment_events)


def reissued_invoices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the invoices for which a replacement card was issued."""
    return card_fact.reissued_invoices(
        Warehouse.at(spark, input_dir).stg_payment_events
    )


def cards_with_dims(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the card mart's input rows with their month, industry and network dimensions."""
    return Warehouse.at(spark, input_dir).cards_with_dims


def cohort_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count activated SMBs per enrollment month."""
    return retention_mart.cohort_sizes(Warehouse.at(spark, input_dir).stg_smbs)


def cohort_spine(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return one row per cohort and tracked month up to the as-of date, with the cohort size."""
    return retention_mart.cohort_spine(cohort_sizes(spark, input_dir), params)


def activity_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last active month of each SMB in the retention mart."""
    warehouse = Warehouse.at(spark, input_dir)
    spans = retention_mart.activity_spans(warehouse.stg_smbs, warehouse.paid_invoices)
    return spans.select("smb_id", "cohort_month", "first_month", "last_month")


def smb_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return total captured value and fees for each SMB with a captured invoice."""
    return channel_mart.smb_revenue(Warehouse.at(spark, input_dir).paid_invoices)


def channel_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the channel mart's unrounded totals: SMB count, cost and revenue per cohort."""
    warehouse = Warehouse.at(spark, input_dir)
    return channel_mart.channel_cohorts(
        warehouse.dim_smb, smb_revenue(spark, input_dir)
    )


def _get_view(spark: SparkSession, input_dir: str, view_name: str) -> DataFrame:
    warehouse = Warehouse.at(spark, input_dir)
    warehouse.expose(view_name)
    return warehouse.relation(view_name)


def _publish(warehouse: Warehouse, model: str, output_dir: str | None) -> DataFrame:
    unique_key = DIMENSIONS_AND_FACTS.get(model, ())
    published_df = publish(
        warehouse.relation(model), output_dir, model, unique=unique_key
    )
    return sort_for_display(published_df, model) if model in MARTS else published_df
