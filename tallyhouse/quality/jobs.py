"""Jobs that check, audit and repair the raw tables.

A repair makes all raw tables available in its output directory, which may be its input directory
if that was created by a load. Unchanged tables and parts are referenced rather than copied, so the
input must be retained. Repairs written to the same directory are cumulative and idempotent.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.quality import checks, event_audits, repairs, stored_repairs
from tallyhouse.quality.profile import profile_tables
from tallyhouse.session import checkpoint, resolve_output_dir, run_concurrently
from tallyhouse.sources.files import RawTableCatalog, link_raw_tables, read_raw
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import publish
from tallyhouse.warehouse.models import Warehouse

log = logging.getLogger(__name__)


def data_quality_suite(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Run all checks, write the report, and write and log samples of bad fees and orphan cards.

    ``checks.all_passed`` reduces the report to pass or fail, as does the CLI exit status.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    raw = RawTableCatalog(spark, input_dir)

    def report_failures(name: str, failures: DataFrame) -> None:
        for row in publish(failures, output_dir, name).take(checks.FAILURE_SAMPLE_SIZE):
            log.warning("%s: %s", name, ", ".join(map(str, row)))

    def check_cards() -> DataFrame:
        card_findings = checkpoint(checks.compute_card_findings(raw[EVENTS], params))
        report_failures(
            "orphan_card_sample",
            checks.orphan_card_sample(card_findings.filter("is_orphan")),
        )
        return checks.check_events(card_findings, params)

    *results, _ = run_concurrently(
        spark,
        lambda: checkpoint(checks.check_tables(raw, params)),
        check_cards,
        lambda: report_failures(
            "worst_fee_ratios", checks.worst_fee_ratios(raw[EVENTS], params)
        ),
    )
    # The report has only one row per check, so write a single file.
    return publish(
        union_by_name(results).coalesce(1), output_dir, "data_quality_report"
    )


def worst_fee_ratios(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the five captures over the fee limit with the highest fee-to-amount ratios."""
    return checks.worst_fee_ratios(read_raw(spark, input_dir, EVENTS), params)


def orphan_card_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return five cards with no issuance event, for debugging."""
    return checks.orphan_card_sample(
        checks.find_orphan_cards(read_raw(spark, input_dir, EVENTS))
    )


def repair_audit(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Dry-run the repairs and return the affected and total counts of fees and cards."""
    return repairs.repair_audit(read_raw(spark, input_dir, EVENTS), params)


def defect_impact(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Report how many fees and cards are defective, and by how much revenue is overstated."""
    return repairs.defect_impact(read_raw(spark, input_dir, EVENTS), params)


def repair_fee_scale(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the events, rescaling once each fee that was recorded 100 times too large."""
    warehouse_dir = link_raw_tables(spark, input_dir, output_dir)
    events = stored_repairs.repair_fee_scale(spark, warehouse_dir, params).read()
    return events.select(
        *EVENTS.columns, coalesce_false("was_repaired").alias("was_repaired")
    )


def repair_fees_until_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the events with fees rescaled until the fee check passes, and return the corrections."""
    warehouse_dir = link_raw_tables(spark, input_dir, output_dir)
    events = stored_repairs.repair_fees_until_clean(spark, warehouse_dir, params).read()
    if not checks.all_passed(
        checks.run_checks(events, EVENTS, checks.check_fee_ratio(params))
    ):
        raise RuntimeError("the fee check still fails on the repaired events")
    return events.filter("rounds > 0").select(
        "event_id",
        "amount",
        "fee_before",
        F.col("interchange_fee").alias("fee_after"),
        "rounds",
    )


def repair_orphan_cards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the events plus a traceable synthetic event for each missing issuance."""
    warehouse_dir = link_raw_tables(spark, input_dir, output_dir)
    return (
        stored_repairs.repair_orphan_cards(spark, warehouse_dir, params)
        .read()
        .select(EVENTS.columns)
    )


def backfill_churn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the SMBs, backfilling the churn date where the last capture is more than 60 days old."""
    warehouse_dir = link_raw_tables(spark, input_dir, output_dir)
    return stored_repairs.backfill_churn(spark, warehouse_dir, params).read()


def event_sequence_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return events that are invalid transitions in the card lifecycle."""
    return event_audits.event_sequence_violations(
        Warehouse.at(spark, input_dir).stg_payment_events
    )


def repeated_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return duplicate events logged under a new id, whose fees are double-counted."""
    return event_audits.repeated_events(
        Warehouse.at(spark, input_dir).stg_payment_events
    )


def event_invoice_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return events that are inconsistent with their invoice, SMB or card."""
    warehouse = Warehouse.at(spark, input_dir)
    return event_audits.event_invoice_mismatches(
        warehouse.stg_payment_events, warehouse.stg_invoices, warehouse.stg_smbs
    )


def approx_table_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile null, distinct and dominant values of every raw column to detect drift and hot keys."""
    return profile_tables(RawTableCatalog(spark, input_dir))
