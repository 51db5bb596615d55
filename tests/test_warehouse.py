"""Edge case tests for the warehouse models, with hand-calculated expected values."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.params import DEFAULT_PARAMS
from tallyhouse.sources.tables import DuplicateKeyError, open_table
from tallyhouse.warehouse import card_mart, jobs
from tallyhouse.warehouse.dimensions import dim_date
from tallyhouse.warehouse.models import Warehouse
from tests.support.results import assert_same_rows, shown
from tests.support.rows import (
    acquisition,
    entry,
    event,
    invoice,
    smb,
    create_warehouse,
    write_tables,
)


def test_dim_date_matches_standard_library(spark):
    start = DEFAULT_PARAMS.calendar_start.toordinal()
    end = DEFAULT_PARAMS.calendar_end.toordinal()
    expected = []
    for day in map(date.fromordinal, range(start, end + 1)):
        quarter = (day.month + 2) // 3
        week_fields = day.isocalendar().week, int(f"{day:%w}"), f"{day:%a}"
        period_starts = (
            day.replace(day=1),
            date(day.year, 3 * quarter - 2, 1),
            date(day.year, 1, 1),
        )
        month_fields = day.year, quarter, day.month, f"{day:%b}"
        expected.append(
            (
                day,
                *month_fields,
                *week_fields,
                day.day,
                *period_starts,
                day.weekday() >= 5,
                f"{day:%Y-%m}",
            )
        )
    assert len(expected) == 1_187
    assert_same_rows(dim_date(spark).collect(), expected)


def test_staging_trims_only_spaces_and_uses_unicode_case_mapping(spark):
    churned_smb = smb(
        business_name=" \tA\xa0 ", industry="CAFÉS ", state="ß", churned_at="2025-02-01"
    )
    staged_df = create_warehouse(
        spark, smbs=[churned_smb | {"activated_at": None}]
    ).stg_smbs
    columns = ("business_name", "industry", "state_code", "smb_status")
    assert staged_df.select(*columns).first() == (
        "\tA\xa0",
        "cafés ",
        "SS",
        "never_activated",
    )


def test_staging_job_registers_view(spark, sample_dir):
    assert (
        jobs.stg_invoices(spark, sample_dir).count()
        == spark.table("stg_invoices").count()
        > 0
    )


def test_dim_smb_with_duplicate_acquisitions_is_returned_but_not_published(
    spark, tmp_path, out, caplog
):
    tables = {"raw_smbs": [smb()], "raw_acquisitions": [acquisition(), acquisition()]}
    assert jobs.dim_smb(spark, write_tables(tmp_path, tables), out).count() == 2
    assert not open_table(spark, out, "dim_smb").exists
    assert "s1" in caplog.text


def test_fct_invoices_rejects_duplicate_invoices(spark, tmp_path, out):
    with pytest.raises(DuplicateKeyError):
        jobs.fct_invoices(
            spark, write_tables(tmp_path, {"raw_invoices": [invoice()] * 2}), out
        )
    assert not open_table(spark, out, "fct_invoices").exists


def test_invoice_outcome_has_no_failed_status(spark):
    fact_df = create_warehouse(
        spark,
        invoices=[invoice("declined"), invoice("early", "2024-09-30"), invoice("lost")],
        payment_events=[
            event("vc_issued", invoice_id="declined"),
            event("declined", invoice_id="declined"),
            event("expired", invoice_id="lost"),
        ],
    ).fct_invoices
    assert shown(
        fact_df, "invoice_id", "invoice_outcome", "vc_count", "invoice_month"
    ) == [
        "declined in_flight 1 2025-02-01",
        "early no_payment_attempt 0 None",
        "lost no_payment_attempt 1 2025-02-01",
    ]


def test_fct_invoices_takes_max_of_each_reconciliation_column_independently(spark):
    reconciliations = [
        entry("matched", received=100, source_system="manual"),
        entry("partial", received=90, source_system="erp"),
    ]
    fact_df = create_warehouse(
        spark, invoices=[invoice()], reconciliations=reconciliations
    ).fct_invoices
    columns = ("amount_received", "reconciliation_status", "source_system")
    assert shown(fact_df, *columns) == ["100.00 partial manual"]


def test_card_status_follows_precedence_and_mart_excludes_orphans(spark):
    event_types = ("authorized", "captured", "reissued", "vc_issued")
    warehouse = create_warehouse(
        spark,
        smbs=[smb()],
        payment_events=[
            event(event_type, virtual_card_id=event_type) for event_type in event_types
        ],
    )
    columns = (
        "virtual_card_id",
        "final_status",
        "was_first_time_success",
        "is_orphan_vc",
    )
    assert shown(warehouse.fct_payment_lifecycle, *columns) == [
        "authorized unknown_orphan False True",
        "captured captured True True",
        "reissued in_flight_post_reissue False False",
        "vc_issued in_flight False False",
    ]
    assert warehouse.mart_virtual_card_lifecycle.agg(F.sum("total_vcs")).first()[0] == 2


def test_card_mart_uses_exact_median_and_excludes_chargebacks_from_gmv(spark):
    events = [
        event("vc_issued", "2025-02-02 00:00", virtual_card_id="a"),
        event("captured", "2025-02-02 01:00", virtual_card_id="a", amount=30),
        event("vc_issued", "2025-02-02 00:00", virtual_card_id="b"),
        event("captured", "2025-02-02 02:00:36", virtual_card_id="b"),
        event("chargeback", "2025-03-01", virtual_card_id="b"),
    ]
    warehouse = create_warehouse(spark, smbs=[smb()], payment_events=events)
    cards_df = card_mart.cards_with_dims(
        warehouse.fct_payment_lifecycle, warehouse.stg_smbs, F.lit("amex")
    )
    mart_df = card_mart.mart_virtual_card_lifecycle(cards_df)
    metric_columns = (
        "median_hours_to_capture",
        "first_time_success_rate_pct",
        "gmv_captured",
    )
    assert shown(mart_df, "card_network", *metric_columns) == ["amex 1.51 100.00 30.00"]


def test_retention_includes_idle_months_within_active_span_and_stops_at_its_end(spark):
    mart_df = create_warehouse(
        spark,
        smbs=[smb("s1", "2025-01-10"), smb("quiet", "2026-01-10")],
        invoices=[invoice("i1", "2025-03-05"), invoice("i2", "2025-05-31")],
        payment_events=[
            event("captured", invoice_id=invoice_id) for invoice_id in ("i1", "i2")
        ],
    ).mart_smb_cohort_retention
    assert shown(mart_df, "activity_month", "retention_pct") == [
        *("2025-01-01 100.00", "2025-02-01 0.00", "2025-03-01 100.00"),
        *("2025-04-01 100.00", "2025-05-01 100.00"),
        *("2026-01-01 100.00", "2026-02-01 0.00", "2026-03-01 0.00"),
    ]


@pytest.mark.parametrize(
    ("cohort", "as_of", "fee", "expected"),
    [
        ("2024-10-01", date(2026, 3, 31), 91, "18.2 120.00 2.40"),
        ("2026-03-01", date(2026, 3, 31), 91, "1.0 182.00 3.64"),
        ("2026-03-01", date(2026, 3, 1), 91, "0.0 182.00 3.64"),
        ("2026-04-01", date(2026, 3, 2), 91, "-1.0 -2184.00 -43.68"),
        ("2026-03-01", date(2026, 3, 31), -1, "1.0 -24.00 -0.48"),
    ],
)
def test_ltv_is_min_of_projection_and_cap(spark, cohort, as_of, fee, expected):
    raw_tables = create_warehouse(
        spark,
        smbs=[smb("s1", cohort), smb("s2", cohort, activated_at=None)],
        acquisitions=[acquisition("s1"), acquisition("s2")],
        invoices=[invoice()],
        payment_events=[event("captured", interchange_fee=fee), event("chargeback")],
    ).raw
    mart_df = Warehouse(
        spark, raw_tables, replace(DEFAULT_PARAMS, as_of=as_of)
    ).mart_channel_unit_economics
    assert shown(mart_df, "months_observed", "ltv_estimate", "ltv_cac_ratio") == [
        expected
    ]


def test_exception_thresholds_are_exclusive(spark):
    entries_by_invoice = {
        "a_two_percent": entry("partial", received="98.00"),
        "b_beyond": entry("partial", received="97.99"),
        "c_no_amount": entry("partial", received=None),
        "d_96_hours": entry("matched", "2025-02-06 00:00:00"),
        "e_later": entry("matched", "2025-02-06 00:00:01"),
    }
    exceptions_df = create_warehouse(
        spark,
        smbs=[smb()],
        invoices=[invoice(invoice_id) for invoice_id in entries_by_invoice],
        payment_events=[
            event("captured", "2025-02-02", invoice_id=invoice_id)
            for invoice_id in entries_by_invoice
        ],
        reconciliations=[
            row | {"invoice_id": invoice_id}
            for invoice_id, row in entries_by_invoice.items()
        ],
    ).mart_reconciliation_exceptions
    assert shown(exceptions_df, "invoice_id", "exception_type") == [
        "a_two_percent partial_small_delta",
        "b_beyond partial_large_delta",
        "c_no_amount partial_small_delta",
        "e_later slow_reconciliation",
    ]


def test_capture_after_reporting_date_has_negative_age(spark):
    warehouse = create_warehouse(
        spark,
        smbs=[smb()],
        invoices=[invoice()],
        payment_events=[event("captured", "2026-04-01")],
    )
    exceptions_df = warehouse.mart_reconciliation_exceptions
    assert shown(exceptions_df, "exception_type", "hours_since_capture") == [
        "no_rec_record -24.0"
    ]


def test_exceptions_are_sorted_oldest_first(spark, sample_dir):
    exceptions_df = jobs.mart_reconciliation_exceptions(spark, sample_dir)
    ages = [row.hours_since_capture for row in exceptions_df.collect()]
    assert ages and ages == sorted(ages, reverse=True)
