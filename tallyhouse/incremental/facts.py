"""Incremental merge of loaded deliveries into the stored fact tables, one arrival date at a time.

Changes for all pending days are computed together, so a ten-day catch-up scans the history once
rather than ten times. The history of each affected key is pre-aggregated by arrival date, and each
daily version is built from those partial aggregates. The days are then upserted and committed in
order. Fact tables are partitioned by month. A run rewrites each affected partition once and keeps
the affected rows in small side partitions, so its subsequent days rewrite only those.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import ISSUANCE_EVENT_TYPES, is_type
from tallyhouse.functions.numbers import coalesce_false
from tallyhouse.functions.times import day_of, month_of
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.operators.joins import join_null_safe, lookup, union_by_name
from tallyhouse.operators.sieve import flag_candidate_matches, prefilter_by_keys
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint, scratch_table, run_concurrently
from tallyhouse.sources.schemas import EVENTS, INVOICES, RECONCILIATIONS, TableSpec
from tallyhouse.sources.tables import StoredTable, assign_partition, build_tombstones
from tallyhouse.warehouse import staging
from tallyhouse.warehouse.card_fact import (
    CARD_GRAIN,
    card_milestones,
    preaggregate_events,
    with_lifecycle,
)
from tallyhouse.warehouse.card_mart import issue_month
from tallyhouse.warehouse.invoice_fact import (
    INVOICE_GRAIN,
    assemble_fact,
    combine_outcomes,
    invoice_outcomes,
    invoice_reconciliation,
)
from tallyhouse.warehouse.models import Warehouse

# Helper columns: a row's arrival date (null for raw rows), the pending days that affect its key,
# and the date of the end-of-day snapshot that a version represents.
ARRIVED_ON = "arrived_on"
DAYS = "days"
VERSION_DAY = "version_day"


def merge_invoice_fact(
    ledger: DeliveryLedger, fact: StoredTable, params: Params = DEFAULT_PARAMS
) -> None:
    """Initialize the invoice fact from the raw tables if needed, then apply all pending days."""
    raw_warehouse = Warehouse(ledger.spark, ledger.raw, params)
    run_concurrently(
        ledger.spark,
        partial(ledger.take_in, EVENTS, RECONCILIATIONS),
        partial(
            fact.start_with,
            lambda: assign_partition(raw_warehouse.fct_invoices, _sent_month()),
        ),
    )
    tables = (INVOICES, EVENTS, RECONCILIATIONS)
    build_versions = partial(
        invoice_versions, *[_read_history(ledger, t) for t in tables], params=params
    )
    _upsert_pending_days(ledger, tables, fact, INVOICE_GRAIN, build_versions)


def merge_card_fact(ledger: DeliveryLedger, fact: StoredTable) -> None:
    """Initialize the card fact from the raw events if needed, then apply all pending days."""
    initialize_card_fact(ledger, fact)
    _upsert_pending_days(
        ledger,
        [EVENTS],
        fact,
        CARD_GRAIN,
        partial(card_versions, _read_history(ledger, EVENTS)),
    )


def initialize_card_fact(ledger: DeliveryLedger, fact: StoredTable) -> None:
    """Ingest delivered events, and build the card fact from the raw events if it does not exist."""
    build_cards = partial(
        Warehouse(ledger.spark, ledger.raw).to_store, "fct_payment_lifecycle"
    )
    run_concurrently(
        ledger.spark,
        partial(ledger.take_in, EVENTS),
        partial(
            fact.start_with, lambda: assign_partition(build_cards(), issue_month())
        ),
    )


def invoice_versions(
    invoices: DataFrame,
    events: DataFrame,
    reconciliations: DataFrame,
    news: DataFrame,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Build upserts and tombstones for each invoice, as of each day it has new rows in ``news``.

    A delivered invoice may have been superseded by an earlier delivery with a different sent date,
    so a tombstone is also emitted for the month partition of each of its deliveries.
    """
    pending_days = _get_pending_days_by_key(
        news.dropna(subset=INVOICE_GRAIN), INVOICE_GRAIN
    )
    arrival_grain = (*INVOICE_GRAIN, DAYS, ARRIVED_ON)
    version_grain = (*INVOICE_GRAIN, VERSION_DAY)
    invoices = _get_affected_history(invoices, pending_days, INVOICE_GRAIN)
    events = checkpoint(_get_affected_history(events, pending_days, INVOICE_GRAIN))
    reconciliations = _get_affected_history(
        reconciliations, pending_days, INVOICE_GRAIN
    )
    # Count each card on its first arrival date. The struct makes the raw rows' null sort first.
    new_card_counts = (
        events.groupBy(*INVOICE_GRAIN, DAYS, *CARD_GRAIN)
        .agg(F.min(F.struct(ARRIVED_ON))[ARRIVED_ON].alias(ARRIVED_ON))
        .groupBy(*arrival_grain)
        .agg(F.count(*CARD_GRAIN).alias("vc_count"))
    )
    outcomes = invoice_outcomes(staging.stg_payment_events(events), arrival_grain).drop(
        "vc_count"
    )
    reconciliation_aggs = invoice_reconciliation(
        staging.stg_reconciliations(reconciliations), arrival_grain
    )
    versions = assemble_fact(
        _explode_to_daily_versions(staging.stg_invoices(invoices)),
        combine_outcomes(
            _explode_to_daily_versions(union_by_name([outcomes, new_card_counts])),
            version_grain,
        ),
        invoice_reconciliation(
            _explode_to_daily_versions(reconciliation_aggs), version_grain
        ),
        params,
        version_grain,
    )
    delivered_invoices = _get_affected_history(
        news.dropna(subset="invoice_sent_at"), pending_days, INVOICE_GRAIN
    )
    return union_by_name(
        [
            assign_partition(versions, _sent_month()),
            _build_tombstones(delivered_invoices, INVOICE_GRAIN, _sent_month()),
        ]
    )


def card_versions(events: DataFrame, news: DataFrame) -> DataFrame:
    """Build upserts and tombstones for each card, as of each day it is affected by ``news``.

    An invoice's first reissue affects all of its cards, even those without a new event. A card may
    move to another month or lose all its events, so tombstones are emitted for every partition it
    could have been in: the months of its past and current issuances, and the null-month partition.
    """
    news = staging.stg_payment_events(news)
    events = staging.stg_payment_events(events)

    def with_first_reissue(df: DataFrame, invoices: DataFrame) -> DataFrame:
        reissues = lookup(
            events.filter(is_type("reissued")), invoices, *INVOICE_GRAIN, how="semi"
        )
        first_reissue = F.min(F.struct(ARRIVED_ON)).alias("first_reissue")
        return lookup(
            df, reissues.groupBy(*INVOICE_GRAIN).agg(first_reissue), *INVOICE_GRAIN
        )

    reissue_day = F.col("first_reissue")[ARRIVED_ON]
    new_reissues = news.filter(is_type("reissued")).dropna(subset=INVOICE_GRAIN)
    first_reissues = with_first_reissue(
        new_reissues, new_reissues.select(*INVOICE_GRAIN).distinct()
    ).filter(F.isnull("first_reissue") | (F.col(ARRIVED_ON) <= reissue_day))
    sibling_events = _get_affected_history(
        events, _get_pending_days_by_key(first_reissues, INVOICE_GRAIN), INVOICE_GRAIN
    )
    sibling_days = sibling_events.select(*CARD_GRAIN, F.explode(DAYS).alias(ARRIVED_ON))
    pending_days = _get_pending_days_by_key(
        union_by_name([news, sibling_days]), CARD_GRAIN
    )
    affected_events = _get_affected_history(
        events, pending_days, CARD_GRAIN
    ).withColumn("month", month_of("event_ts"))
    event_aggs = scratch_table(
        preaggregate_events(
            affected_events, grain=(*CARD_GRAIN, DAYS, ARRIVED_ON, "month")
        )
    )
    milestones = card_milestones(
        _explode_to_daily_versions(event_aggs), grain=(*CARD_GRAIN, VERSION_DAY)
    )
    cards = with_first_reissue(milestones, event_aggs.select(*INVOICE_GRAIN).distinct())
    had_reissue = F.isnotnull("first_reissue") & ~coalesce_false(
        reissue_day > F.col(VERSION_DAY)
    )
    versions = with_lifecycle(cards, had_reissue).drop("first_reissue")

    issuances = union_by_name(
        [event_aggs, _get_affected_history(news, pending_days, CARD_GRAIN)]
    ).filter(is_type(*ISSUANCE_EVENT_TYPES))
    tombstones = _build_tombstones(
        union_by_name([issuances, pending_days]), CARD_GRAIN, month_of("event_ts")
    )
    return union_by_name([assign_partition(versions, issue_month()), tombstones])


def invoices_with_news(ledger: DeliveryLedger, invoices: DataFrame) -> DataFrame:
    """Prefilter to invoices referenced by a loaded delivery. May include false positives."""
    delivered_keys = [
        ledger.loaded(table).select(*INVOICE_GRAIN)
        for table in (INVOICES, EVENTS, RECONCILIATIONS)
    ]
    return prefilter_by_keys(invoices, union_by_name(delivered_keys), INVOICE_GRAIN)


def cards_with_news(ledger: DeliveryLedger, cards: DataFrame) -> DataFrame:
    """Prefilter to cards that have a loaded event or whose invoice has a loaded reissue.

    The result may include false positives.
    """
    loaded_events = staging.stg_payment_events(ledger.loaded(EVENTS))
    flagged = flag_candidate_matches(cards, loaded_events, CARD_GRAIN, "has_news")
    flagged = flag_candidate_matches(
        flagged, loaded_events.filter(is_type("reissued")), INVOICE_GRAIN, "is_sibling"
    )
    return flagged.filter("has_news OR is_sibling").select(cards.columns)


def get_changed_rows(
    fact: StoredTable, key: Sequence[str], prefilter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return rows that differ from the initial fact table, labelled 'inserted' or 'updated'."""
    change_type = F.when(F.isnull("before"), "inserted").otherwise("updated")
    return fact.net_changes(key, prefilter).select(
        "after.*", change_type.alias("change")
    )


def _sent_month() -> Column:
    return month_of("invoice_sent_at")


def _build_tombstones(df: DataFrame, key: Sequence[str], month: Column) -> DataFrame:
    """Build tombstones that delete affected keys from a month partition on each pending day."""
    exploded = df.withColumn(VERSION_DAY, F.explode(DAYS))
    return build_tombstones(exploded, [*key, VERSION_DAY], F.array(month))


def _read_history(ledger: DeliveryLedger, table: TableSpec) -> DataFrame:
    loaded = ledger.loaded(table).select(
        *table.columns, day_of("received_at").alias(ARRIVED_ON)
    )
    return union_by_name([ledger.raw[table], loaded])


def _get_pending_days_by_key(news: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collect the set of pending days that affect each key."""
    return scratch_table(news.groupBy(*key).agg(F.collect_set(ARRIVED_ON).alias(DAYS)))


def _get_affected_history(
    history: DataFrame, pending_days: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the history rows of the affected keys, joined with their pending days."""
    return join_null_safe(
        prefilter_by_keys(history, pending_days, key), pending_days, key
    )


def _explode_to_daily_versions(df: DataFrame) -> DataFrame:
    """Explode each row to its key's pending days that fall on or after its arrival date."""
    exploded = df.withColumn(VERSION_DAY, F.explode(DAYS))
    return exploded.filter(~coalesce_false(F.col(ARRIVED_ON) > F.col(VERSION_DAY)))


def _upsert_pending_days(
    ledger: DeliveryLedger,
    tables: Sequence[TableSpec],
    fact: StoredTable,
    key: Sequence[str],
    build_versions: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert the pending days in order.

    For each applied day, the fact's metadata stores a revision: the sum of the batch numbers of
    that day's deliveries. The sum increases whenever a later run adds or revises a delivery, which
    makes that day and all later days pending again.
    """
    new_rows = union_by_name(map(ledger.news, tables)).withColumn(
        ARRIVED_ON, day_of("received_at")
    )
    revisions = dict(sorted(new_rows.groupBy(ARRIVED_ON).sum("batch").collect()))
    applied_revisions = fact.notes.get("applied_days", {})
    pending_days = [
        day
        for day, revision in revisions.items()
        if applied_revisions.get(str(day)) != revision
    ]
    if not pending_days:
        return
    changes = scratch_table(
        build_versions(new_rows.filter(F.col(ARRIVED_ON) >= pending_days[0]))
    )
    metadata_by_day = {}
    for day in (day for day in revisions if day >= pending_days[0]):
        progress = {
            str(applied_day): revision
            for applied_day, revision in revisions.items()
            if applied_day <= day
        }
        metadata_by_day[day] = {"applied_days": progress}
    fact.upsert_in_turns(changes, key, VERSION_DAY, metadata_by_day)
