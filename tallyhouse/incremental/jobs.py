"""Jobs that incrementally apply deliveries to a stored model. Reuse the output directory across runs.

Each job returns the changes since the model was first written to that directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.incremental import facts, history, marts
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.sources.tables import publish
from tallyhouse.warehouse.card_fact import CARD_GRAIN
from tallyhouse.warehouse.invoice_fact import INVOICE_GRAIN


def merge_fct_invoices(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Upsert each day's deliveries into the invoice fact. Return new and changed invoices."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    fact = ledger.output("current/fct_invoices")
    facts.merge_invoice_fact(ledger, fact, params)
    return facts.get_changed_rows(
        fact, INVOICE_GRAIN, partial(facts.invoices_with_news, ledger)
    )


def merge_fct_payment_lifecycle(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each day's new and late events into the card fact. Return new and changed cards."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    fact = ledger.output("current/fct_payment_lifecycle")
    facts.merge_card_fact(ledger, fact)
    return facts.get_changed_rows(
        fact, CARD_GRAIN, partial(facts.cards_with_news, ledger)
    )


def sync_exception_queue(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Update the exception queue and publish the exceptions that opened, closed or changed type."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    queue = ledger.output("current/mart_reconciliation_exceptions")
    marts.sync_queue(ledger, queue, params)
    return publish(
        marts.get_queue_changes(queue), ledger.output_dir, "exception_queue_changes"
    )


def restate_card_mart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the card mart months changed by new and late events. Return a restatement report."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    cards = ledger.output("restatement/cards")
    baseline = ledger.output("restatement/first_edition")
    mart = ledger.output("current/mart_virtual_card_lifecycle")
    marts.restate_cards(ledger, cards, baseline, mart)
    return marts.build_restatement_report(baseline.read(), mart.read())


def dim_smb_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each SMB's industry, state, tier and status as SCD Type 2. Return all versions."""
    ledger = DeliveryLedger(spark, input_dir, output_dir)
    history_table = ledger.output("current/dim_smb_history")
    history.update_smb_history(ledger, history_table)
    return history_table.read()
