"""Repairs for raw tables in a stored warehouse. Each is one commit, and they can run in any order.

All repairs are idempotent. The churn backfill and synthetic issuances are inherently so; the fee
repair records the event table parts it has already processed in the table's metadata.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.cards import has_mis_scaled_fee
from tallyhouse.params import Params
from tallyhouse.quality import repairs
from tallyhouse.sources.files import RawTableCatalog, resolve_table_paths
from tallyhouse.sources.schemas import EVENTS, SMBS, TableSpec
from tallyhouse.sources.tables import PART, StoredTable, open_table

log = logging.getLogger(__name__)

# Metadata key listing the processed parts. A load that rewrites a part removes it from the list.
FEES_CHECKED = "fees_checked"


def backfill_churn(spark: SparkSession, folder: str, params: Params) -> StoredTable:
    smbs = open_table(spark, folder, SMBS.name)
    raw = RawTableCatalog(spark, folder)
    backfilled = repairs.backfill_churn(raw[SMBS], raw[EVENTS], params)
    smbs.replace(backfilled, **smbs.notes | {"churn_backfilled": True})
    log.info("%d SMBs were marked as churned", smbs.read().filter("was_marked").count())
    return smbs


def repair_fee_scale(spark: SparkSession, folder: str, params: Params) -> StoredTable:
    events = open_table(spark, folder, EVENTS.name)
    unchecked_parts = sorted(events.parts.keys() - events.notes.get(FEES_CHECKED, []))
    if unchecked_parts or "was_repaired" not in events.read().columns:
        _rescale_fees(events, unchecked_parts, repairs.repair_fee_scale, params)
    return events


def repair_fees_until_clean(
    spark: SparkSession, folder: str, params: Params
) -> StoredTable:
    events = open_table(spark, folder, EVENTS.name)
    _rescale_fees(events, list(events.parts), repairs.repair_fees_until_clean, params)
    return events


def repair_orphan_cards(
    spark: SparkSession, folder: str, params: Params
) -> StoredTable:
    """Append synthetic issuances as a separate part, so existing events are not rewritten."""
    events = open_table(spark, folder, EVENTS.name)
    orphans = repairs.get_first_orphan_events(events.read())
    log.info("%d cards will get a substitute issuance", orphan_count := orphans.count())
    if orphan_count:
        synthetic_issuances = repairs.build_synthetic_issuances(
            orphans, events.read(), params
        )
        total_added = events.notes.get("issuances_added", 0) + orphan_count
        events.put(
            f"substitutes-{total_added}",
            synthetic_issuances,
            issuances_added=total_added,
        )
    return events


def read_repaired_keys(spark: SparkSession, folder: str, table: TableSpec) -> DataFrame:
    """Read the keys of rows flagged by a repair from the table's files."""
    reader = spark.read.schema(
        f"{table.key} string, was_repaired boolean, was_marked boolean"
    )
    df = reader.parquet(*resolve_table_paths(spark, folder, table.name))
    return df.filter("was_repaired OR was_marked").select(table.key)


def _rescale_fees(
    events: StoredTable,
    part_names: list[str],
    repair_fn: Callable[[DataFrame, Params], DataFrame],
    params: Params,
) -> None:
    df = events.read_placed(part_names).select(*EVENTS.columns, PART)
    bad_fee_count = df.filter(has_mis_scaled_fee(params)).count()
    log.info("%d fees will be scaled down", bad_fee_count)
    metadata = {FEES_CHECKED: sorted(events.parts), "fees_repaired": bad_fee_count}
    events.put_parts(repair_fn(df, params), drop=part_names, regroup=False, **metadata)
