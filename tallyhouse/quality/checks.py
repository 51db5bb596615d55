"""Data-quality checks. Each yields ``check_name, table_name, observed, passed``.

Checks read the raw tables, so event types are matched exactly. Nulls are not violations unless a
check says otherwise. Row-level checks are ``Check`` instances and share a single scan per table.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import (
    has_mis_scaled_fee,
    lacks_issuance,
    is_outside_time_window,
)
from tallyhouse.functions.numbers import coalesce_false, rounded_percent, total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.sources.files import RawTables
from tallyhouse.sources.schemas import EVENTS, INVOICES, RAW_TABLES, SMBS, TableSpec
from tallyhouse.sources.tables import find_duplicate_keys

CARD_ID = "virtual_card_id"
FAILURE_SAMPLE_SIZE = 5


@dataclass(frozen=True)
class Check:
    """An aggregate expression and its inclusive passing range. By default it must equal 0."""

    name: str
    observed: Column
    low: int = 0
    high: int | None = 0


def run_checks(df: DataFrame, table: TableSpec, *checks: Check) -> DataFrame:
    """Evaluate the checks in a single pass and return one result row per check."""
    results = []
    for check in checks:
        upper_bound = check.observed if check.high is None else check.high
        results.append(
            F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(table.name).alias("table_name"),
                check.observed.alias("observed"),
                check.observed.between(check.low, upper_bound).alias("passed"),
            )
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def check_non_empty() -> Check:
    return Check("non_empty", F.count("*"), low=1, high=None)


def check_row_count(low: int, high: int | None = None) -> Check:
    return Check("row_count", F.count("*"), low, high)


def check_positive(name: str, column: str) -> Check:
    return Check(name, F.count_if(F.col(column) <= 0))


def check_order(name: str, earlier_col: str, later_col: str) -> Check:
    """Count rows whose timestamps are out of order. Equal timestamps pass."""
    return Check(name, F.count_if(F.col(later_col) < F.col(earlier_col)))


def check_time_window(params: Params = DEFAULT_PARAMS) -> Check:
    return Check("time_window", F.count_if(is_outside_time_window(params)))


def check_fee_ratio(params: Params = DEFAULT_PARAMS) -> Check:
    return Check("fee_ratio", F.count_if(has_mis_scaled_fee(params)))


def check_unique(df: DataFrame, table: TableSpec) -> DataFrame:
    """Count duplicated key values, not the number of extra rows."""
    return run_checks(
        find_duplicate_keys(df, table.key), table, Check("unique_key", F.count("*"))
    )


def check_references(
    df: DataFrame, parent_df: DataFrame, table: TableSpec
) -> DataFrame:
    """Count rows with no matching parent row, including those with a null foreign key."""
    join_key = table.parent.key
    unmatched_counts = (
        df.groupBy(join_key).count().join(parent_df, join_key, "left_anti")
    )
    return run_checks(unmatched_counts, table, Check("missing_parent", total("count")))


def check_issuance(orphans: DataFrame) -> DataFrame:
    """Count the cards returned by ``find_orphan_cards``."""
    return run_checks(orphans, EVENTS, Check("card_issuance", F.count("*")))


def run_suite(raw: RawTables, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Run all checks on all raw tables. A failed check does not stop the others."""
    card_findings = compute_card_findings(raw[EVENTS], params)
    return union_by_name(
        [check_tables(raw, params), check_events(card_findings, params)]
    )


def check_tables(raw: RawTables, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Run the row count, value, uniqueness and foreign key checks not covered by ``check_events``."""
    row_checks = {table: [] for table in RAW_TABLES if table is not EVENTS} | {
        SMBS: [
            check_row_count(params.min_smbs, params.max_smbs),
            check_order("activation_order", "enrolled_at", "activated_at"),
        ],
        INVOICES: [check_positive("positive_amount", "invoice_amount")],
    }
    return union_by_name(
        [
            *[
                run_checks(raw[t], t, check_non_empty(), *checks)
                for t, checks in row_checks.items()
            ],
            *[check_unique(raw[table], table) for table in (SMBS, INVOICES, EVENTS)],
            *[check_references(raw[t], raw[t.parent], t) for t in (INVOICES, EVENTS)],
        ]
    )


def compute_card_findings(
    events: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute event and card check metrics in one pass: a row per orphan card, and one for the rest."""
    value_checks = check_time_window(params), check_fee_ratio(params)
    count_cols = ["event_count", *[check.name for check in value_checks]]
    is_orphan = coalesce_false("is_orphan")
    return (
        _aggregate_by_card(
            events, *[check.observed.alias(check.name) for check in value_checks]
        )
        .groupBy(
            is_orphan.alias("is_orphan"),
            F.when(is_orphan, F.col(CARD_ID)).alias(CARD_ID),
        )
        .agg(
            F.min("first_event_ts").alias("first_event_ts"),
            *[F.sum(c).alias(c) for c in count_cols],
        )
    )


def check_events(findings: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Run the row count, timestamp, fee and issuance checks on ``compute_card_findings`` output."""
    count_checks = check_non_empty(), check_row_count(params.min_events)
    value_checks = check_time_window(params), check_fee_ratio(params)
    return run_checks(
        findings,
        EVENTS,
        *[replace(check, observed=total("event_count")) for check in count_checks],
        *[replace(check, observed=total(check.name)) for check in value_checks],
        Check("card_issuance", F.count_if("is_orphan")),
    )


def all_passed(report: DataFrame) -> bool:
    return report.filter(~F.col("passed")).isEmpty()


def find_orphan_cards(events: DataFrame) -> DataFrame:
    """Return cards with no issuance event. Events with a null card id count as one card."""
    return _aggregate_by_card(events).filter("is_orphan").drop("is_orphan")


def orphan_card_sample(
    orphans: DataFrame, size: int = FAILURE_SAMPLE_SIZE
) -> DataFrame:
    """Sample ``find_orphan_cards`` output, taking the smallest ids so the result is deterministic."""
    projected = orphans.select(CARD_ID, "event_count", "first_event_ts")
    return projected.orderBy(F.asc_nulls_last(CARD_ID)).limit(size)


def worst_fee_ratios(
    events: DataFrame, params: Params = DEFAULT_PARAMS, size: int = FAILURE_SAMPLE_SIZE
) -> DataFrame:
    """Return the captures with the highest fee-to-amount ratios among those over the fee limit."""
    fee_pct = rounded_percent(F.col("interchange_fee"), F.col("amount"), precision=16)
    return (
        events.filter(has_mis_scaled_fee(params))
        .select(
            "event_id",
            "invoice_id",
            "amount",
            "interchange_fee",
            fee_pct.alias("fee_pct"),
        )
        .orderBy(F.desc("fee_pct"), "event_id")
        .limit(size)
    )


def _aggregate_by_card(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    return events.groupBy(CARD_ID).agg(
        F.count("*").alias("event_count"),
        F.min("event_ts").alias("first_event_ts"),
        lacks_issuance().alias("is_orphan"),
        *extra_aggs,
    )
