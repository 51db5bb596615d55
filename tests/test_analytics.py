"""Edge-case tests for the analytics and event audits, with hand-computed expected values."""

from tallyhouse.analytics import (
    accounts,
    fees,
    journeys,
    receivables,
    rings,
    survival,
    volume,
)
from tallyhouse.analytics.acquisition import cac_payback
from tallyhouse.quality import event_audits
from tallyhouse.sources.schemas import EVENTS, RATES
from tests.support.results import shown
from tests.support.rows import acquisition, entry, event, invoice, smb, create_warehouse


def test_capture_without_matching_rate_uses_default_rate(spark):
    warehouse = create_warehouse(
        spark, smbs=[smb()], payment_events=[event("Captured", amount="100.01")]
    )
    priced_df = fees.price_interchange(
        warehouse.stg_payment_events,
        warehouse.stg_smbs,
        warehouse.stg_interchange_rates,
    )
    assert shown(priced_df, "rate_bps", "used_default", "priced_fee") == [
        "250 True 2.5003"
    ]


def test_fee_audit_uses_rate_effective_on_event_date(spark):
    rates = [
        ("r1", "visa", "retail", 100, "2025-01-01"),
        ("r2", "VISA", "Retail", 200, "2025-02-02"),
    ]
    fees_by_ts = {
        "2024-12-31 23:59": "2.5",
        "2025-02-01 23:59": "1",
        "2025-02-02 00:00": "1",
        "2025-02-02 00:01": "200",
        "2025-02-02 00:02": "2.5",
    }
    warehouse = create_warehouse(
        spark,
        smbs=[smb()],
        interchange_rates=[dict(zip(RATES.columns, rate)) for rate in rates],
        payment_events=[
            event("captured", ts, event_id=ts, interchange_fee=fee)
            for ts, fee in fees_by_ts.items()
        ],
    )
    audit_df = fees.interchange_fee_audit(
        warehouse.stg_payment_events,
        warehouse.stg_smbs,
        warehouse.stg_interchange_rates,
    )
    verdicts = [row.verdict for row in audit_df.orderBy("event_id").collect()]
    assert verdicts == ["either", "visa", "unexplained", "mis_scaled", "mastercard"]


def test_rolling_28_day_window_counts_each_active_smb_once(spark):
    events = [
        event("captured", ts) for ts in ("2025-01-01", "2025-01-01", "2025-01-10")
    ]
    warehouse = create_warehouse(spark, smbs=[smb()], payment_events=events)
    daily_df = volume.daily_payment_volume(
        warehouse.stg_payment_events, warehouse.stg_smbs
    )
    boundary_df = daily_df.filter(
        "date_key IN ('2025-01-28', '2025-01-29', '2025-02-06', '2025-02-07')"
    )
    assert shown(boundary_df, "date_key", "gmv_28d", "active_smbs_28d") == [
        "2025-01-28 300.00 1",
        "2025-01-29 100.00 1",
        "2025-02-06 100.00 1",
        "2025-02-07 0.00 0",
    ]


def test_chained_duplicates_map_to_original_event(spark):
    times = {"a": "00:00:00", "b": "00:02:00", "c": "00:04:00", "d": "00:06:00.000001"}
    events = [
        event("captured", f"2025-02-02 {time}", event_id=key)
        for key, time in times.items()
    ]
    duplicates_df = event_audits.repeated_events(
        create_warehouse(spark, payment_events=events).raw[EVENTS]
    )
    columns = ("event_id", "original_event_id", "seconds_after_original")
    assert shown(duplicates_df, *columns) == ["b a 120.0", "c a 240.0"]


def test_timestamp_ties_are_broken_by_lifecycle_order(spark):
    event_types = ("refunded", "captured", "authorized", "vc_issued")
    events_df = create_warehouse(
        spark, payment_events=list(map(event, event_types))
    ).stg_payment_events
    violations_df = event_audits.event_sequence_violations(events_df)
    assert shown(violations_df, "previous_type", "event_type") == ["captured refunded"]


def test_paths_collapse_consecutive_duplicates_and_capture_odds_handle_self_loops(
    spark,
):
    event_types = {
        "won": ["declined", None, "Declined", "captured", "chargeback"],
        "lost": ["declined", "expired"],
        "unpaid": [],
    }
    warehouse = create_warehouse(
        spark,
        smbs=[smb()],
        invoices=list(map(invoice, event_types)),
        payment_events=[
            event(event_type, invoice_id=key)
            for key in event_types
            for event_type in event_types[key]
        ],
    )
    input_dfs = warehouse.stg_invoices, warehouse.stg_payment_events
    expected_paths = ["", "declined>captured>chargeback", "declined>expired"]
    assert shown(journeys.payment_paths(*input_dfs), "path") == expected_paths
    odds_df = journeys.capture_odds_by_state(*input_dfs, warehouse.stg_smbs)
    rounded_df = odds_df.selectExpr(
        "event_type", "moves", "round(capture_probability, 9)"
    )
    assert shown(rounded_df) == ["declined 3 0.5", "expired 1 0.0"]


def test_invoice_ages_until_capture_month(spark):
    warehouse = create_warehouse(
        spark,
        invoices=[invoice(sent="2025-01-31 23:59", due_date="2025-01-31")],
        payment_events=[event("captured", "2025-04-30 23:59")],
    )
    aging_df = receivables.receivables_aging(
        warehouse.stg_invoices, warehouse.stg_payment_events
    )
    expected = ["2025-01-31 current", "2025-02-28 1_30", "2025-03-31 31_60"]
    assert shown(aging_df, "month_end", "bucket") == expected


def test_backlog_carries_forward_old_invoices_and_never_clears_before_capture(spark):
    captured_at = {"old": "2024-09-28", "prebooked": "2024-10-01"}
    reconciled_at = {"old": "2024-10-02", "prebooked": "2024-09-01"}
    warehouse = create_warehouse(
        spark,
        invoices=list(map(invoice, captured_at)),
        payment_events=[
            event("captured", ts, invoice_id=key) for key, ts in captured_at.items()
        ],
        reconciliations=[
            entry("matched", ts, invoice_id=key) for key, ts in reconciled_at.items()
        ],
    )
    backlog_df = receivables.unreconciled_backlog(
        warehouse.paid_invoices, warehouse.stg_reconciliations
    )
    assert shown(backlog_df)[:2] == [
        "2024-10-01 1 1 1 100.00 3",
        "2024-10-02 0 1 0 0.00 None",
    ]


def test_payback_date_is_unaffected_by_later_negative_fee(spark):
    fees_by_date = {"2025-01-11": 49, "2025-01-21": 1, "2025-02-01": -10}
    warehouse = create_warehouse(
        spark,
        smbs=[smb()],
        acquisitions=[
            acquisition(cost_usd=20),
            acquisition(cost_usd=30, channel="second"),
        ],
        invoices=[invoice()],
        payment_events=[
            event("captured", day, interchange_fee=fee)
            for day, fee in fees_by_date.items()
        ],
    )
    payback_df = cac_payback(
        warehouse.attributed_smbs, warehouse.stg_invoices, warehouse.stg_payment_events
    )
    assert shown(payback_df) == ["organic 2025-01-01 1 50.00 40.0000 2025-01-21 20"]


def test_growth_accounting_tracks_retention_churn_and_reactivation(spark):
    months = ("2024-09-15", "2024-10-15", "2024-12-15")
    warehouse = create_warehouse(
        spark,
        invoices=[invoice(month, month) for month in months],
        payment_events=[event("captured", invoice_id=month) for month in months],
    )
    assert shown(accounts.smb_growth_accounting(warehouse.paid_invoices))[:3] == [
        "2024-10-01 1 0 1 0 0 100.00 0.00",
        "2024-11-01 0 0 0 0 1 0.00 100.00",
        "2024-12-01 1 0 0 1 0 100.00 0.00",
    ]


def test_survival_right_censors_active_smbs(spark):
    warehouse = create_warehouse(
        spark,
        smbs=[
            smb("gone", "2025-01-01"),
            smb("stays", "2025-01-01"),
            smb("new", "2025-05-22"),
        ],
        payment_events=[
            event("captured", "2025-01-11", smb_id="gone"),
            *[
                event("captured", "2025-06-01", smb_id=smb_id)
                for smb_id in ("stays", "new")
            ],
        ],
    )
    lifetimes_df = survival.build_lifetimes(
        warehouse.attributed_smbs, warehouse.raw[EVENTS]
    )
    curve_df = survival.churn_survival(lifetimes_df).drop("channel")
    assert shown(curve_df) == ["10 3 0 1 1.0", "70 2 1 0 0.5", "151 1 0 1 0.5"]
    ltv_row = survival.survival_ltv(lifetimes_df, warehouse.attributed_smbs).first()
    assert ltv_row.expected_days == 70 + 0.5 * 650


def test_rings_connect_via_shared_payers_and_ignore_smb_payer_id_collisions(spark):
    edges = [("s3", "p1"), ("s2", "p1"), ("s2", "p2"), ("s1", "p2"), ("s9", "s1")]
    warehouse = create_warehouse(
        spark,
        invoices=[invoice(s + p, smb_id=s, payer_id=p) for s, p in edges],
        payment_events=[event("chargeback", invoice_id=s + p) for s, p in edges * 2],
    )
    rings_df = rings.chargeback_rings(
        warehouse.stg_invoices, warehouse.stg_payment_events
    )
    assert shown(rings_df.filter("member_id IN ('s1', 's3')")) == [
        "payer s1 s9 1 1 1 100.00",
        "smb s1 s1 3 2 4 400.00",
        "smb s3 s1 3 2 4 400.00",
    ]
