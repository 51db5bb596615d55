from dataclasses import replace

from tallyhouse.params import DEFAULT_PARAMS
from tallyhouse.quality import checks, jobs, repairs
from tallyhouse.sources.files import read_raw
from tallyhouse.sources.schemas import EVENTS, SMBS
from tallyhouse.sources.tables import open_table
from tests.support.faults import stopped_at
from tests.support.results import assert_matches_sql_definition, shown
from tests.support.rows import event, create_df, invoice, smb, create_warehouse


def test_checks_count_violations_at_boundary_values(spark):
    raw_tables = create_warehouse(
        spark,
        smbs=[smb(), smb(), smb(), smb("s2", activated_at="2025-01-09 23:59:59")],
        invoices=[
            invoice(invoice_amount=0),
            invoice("i2", invoice_amount=None, smb_id=None),
        ],
        payment_events=[
            event("vc_issued", "2024-10-01 00:00"),
            event("captured", "2026-05-01 00:00", interchange_fee=10),
            event(
                "captured",
                "2026-05-01 00:01",
                interchange_fee="10.0001",
                invoice_id=None,
            ),
            event("chargeback", "2026-06-15", virtual_card_id=None),
            event(None, "2020-01-01", virtual_card_id="untyped"),
        ],
    ).raw
    report_df = checks.run_suite(
        raw_tables, replace(DEFAULT_PARAMS, min_smbs=4, max_smbs=4, min_events=6)
    )
    assert report_df.count() == 18
    assert shown(
        report_df.filter("NOT passed"), "check_name", "table_name", "observed"
    ) == [
        "activation_order raw_smbs 1",
        "card_issuance raw_payment_events 1",
        "fee_ratio raw_payment_events 1",
        "missing_parent raw_invoices 1",
        "missing_parent raw_payment_events 1",
        "non_empty raw_acquisitions 0",
        "non_empty raw_interchange_rates 0",
        "non_empty raw_reconciliations 0",
        "positive_amount raw_invoices 1",
        "row_count raw_payment_events 5",
        "time_window raw_payment_events 1",
        "unique_key raw_smbs 1",
    ]


def test_suite_writes_report_and_logs_failing_rows(spark, odd_dir, out, caplog):
    assert not checks.all_passed(jobs.data_quality_suite(spark, odd_dir, out))
    assert open_table(spark, out, "data_quality_report").read().count() == 18
    for name in ("worst_fee_ratios", "orphan_card_sample"):
        assert caplog.text.count(name) == 5


def test_defect_checks_fail_before_repairs_and_pass_after(spark, odd_dir):
    def run_defect_checks(events_df):
        fee_results = checks.run_checks(events_df, EVENTS, checks.check_fee_ratio())
        issuance_results = checks.check_issuance(checks.find_orphan_cards(events_df))
        return checks.all_passed(fee_results), checks.all_passed(issuance_results)

    raw_df = read_raw(spark, odd_dir, EVENTS).dropna(subset="virtual_card_id")
    repaired_df = repairs.repair_fees_until_clean(repairs.repair_orphan_cards(raw_df))
    assert (run_defect_checks(raw_df), run_defect_checks(repaired_df)) == (
        (False, False),
        (True, True),
    )


def test_fees_are_rescaled_once_or_until_valid(spark):
    rows = [
        event("captured", event_id="a", interchange_fee=10),
        event("captured", event_id="b", interchange_fee="268.005"),
        event("captured", event_id="c", interchange_fee=5, amount=0),
        event("CAPTURED", event_id="d", interchange_fee=268),
        event("captured", event_id="e", interchange_fee="99999999.9999", amount="0.01"),
    ]
    events_df = create_df(spark, EVENTS.schema, rows)
    columns = ("event_id", "interchange_fee")
    assert shown(
        repairs.repair_fee_scale(events_df).filter("was_repaired"), *columns
    ) == [
        "b 2.6801",
        "e 1000000.0000",
    ]
    assert shown(repairs.repair_fees_until_clean(events_df), *columns, "rounds") == [
        "a 10.0000 0",
        "b 2.6801 1",
        "c 5.0000 0",
        "d 268.0000 0",
        "e 0.0001 6",
    ]


def test_restarted_repair_does_not_rescale_fees_twice(spark, odd_dir, out):
    with stopped_at(EVENTS.name, entry=2, after=True):
        jobs.repair_fee_scale(spark, odd_dir, out)
    repaired_df = jobs.repair_fee_scale(spark, odd_dir, out)
    assert_matches_sql_definition(repaired_df, "repair_fee_scale", odd_dir)
    reported_count = open_table(spark, out, EVENTS.name).notes["fees_repaired"]
    assert reported_count == repaired_df.filter("was_repaired").count()


def test_orphan_repair_continues_id_sequence_and_is_idempotent(spark):
    rows = [
        event("vc_issued", event_id="fixevt_999998", virtual_card_id="repaired"),
        event("expired", "2025-03-09 03:00", virtual_card_id="a", amount=None),
        event("captured", "2025-01-02", virtual_card_id="b", amount=7, event_id="e2"),
        event("authorized", "2025-01-02", virtual_card_id="b", amount=8, event_id="e1"),
        event("captured", virtual_card_id=None),
    ]
    repaired_df = repairs.repair_orphan_cards(create_df(spark, EVENTS.schema, rows))
    added_df = repaired_df.filter(
        "event_type = 'vc_issued' AND virtual_card_id != 'repaired'"
    )
    assert shown(added_df, "virtual_card_id", "event_id", "event_ts", "amount") == [
        "a fixevt_999999 2025-03-09 02:59:00 None",
        "b fixevt_1000000 2025-01-01 23:59:00 8.00",
    ]
    assert repairs.repair_orphan_cards(repaired_df).count() == len(rows) + 2


def test_churn_backfill_uses_exclusive_idle_threshold_and_never_clears_churn(spark):
    smbs = [
        smb("exactly"),
        smb("longer", churned_at="2025-12-31"),
        smb("none", churned_at="2025-02-01"),
    ]
    events = [
        event("captured", "2025-05-01 00:00:00", smb_id=None),
        event("captured", "2025-03-02 00:00:00", smb_id="exactly"),
        event("captured", "2025-03-01 23:59:59", smb_id="longer"),
    ]
    raw_tables = create_warehouse(spark, smbs=smbs, payment_events=events).raw
    backfilled_df = repairs.backfill_churn(raw_tables[SMBS], raw_tables[EVENTS])
    assert shown(backfilled_df, "smb_id", "churned_at", "was_marked") == [
        "exactly None False",
        "longer 2025-04-30 23:59:59 True",
        "none 2025-02-01 00:00:00 False",
    ]
