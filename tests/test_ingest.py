import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.ingest import jobs
from tallyhouse.ingest.first_load import SchemaMismatchError, read_verified
from tallyhouse.ingest.ledger import ChangedInputError
from tallyhouse.ingest.validation import rejection_reason
from tallyhouse.quality.jobs import backfill_churn, repair_fee_scale
from tallyhouse.sources.files import read_raw
from tallyhouse.sources.schemas import EVENTS, INVOICES, SMBS
from tallyhouse.sources.tables import open_table
from tallyhouse.warehouse.jobs import fct_invoices
from tests.support.faults import stopped_at
from tests.support.results import assert_matches_sql_definition, shown
from tests.support.rows import (
    append_parquet_file,
    inbound_record,
    event,
    create_df,
    invoice,
    smb,
    write_tables,
)


def test_validation_enforces_strict_value_formats(spark):
    # These values are synthetic and deliberately corrupted for this test.
    cases = [
        ({"amount": "-007.005", "event_id": "😀" * 20, "smb_id": ""}, None),
        ({"amount": "9999999999.994"}, None),
        ({"amount": "9999999999.995"}, "overflow"),
        ({"interchange_fee": "9" * 50}, "overflow"),
        *[
            ({"amount": text}, "malformed")
            for text in ("", " 1", "1e3", "+1", "1.", "١", "1\n")
        ],
        ({"event_ts": "2026-02-29 10:00:00"}, "malformed"),
        ({"event_ts": "2026-04-03T10:00:00"}, "malformed"),
        ({"event_ts": "", "amount": "9" * 50}, "malformed"),
        ({"event_ts": "", "smb_id": "x" * 21}, "too_long"),
        ({"event_ts": None, "smb_id": "x" * 21}, "missing_value"),
    ]
    rows = [
        inbound_record(event("captured"), EVENTS, **overrides) for overrides, _ in cases
    ]
    reasons_df = (
        create_df(spark, EVENTS.inbound_schema, rows)
        .orderBy("delivery_id")
        .select(rejection_reason(EVENTS))
    )
    assert [reason for (reason,) in reasons_df.collect()] == [
        reason for _, reason in cases
    ]


@pytest.mark.parametrize("beside_good_files", [False, True])
def test_rejects_file_with_missing_column(spark, tmp_path, beside_good_files):
    input_dir = tmp_path / "a b+c"
    append_parquet_file(input_dir, SMBS.name, [smb(state="CO")])
    valid_file = next(input_dir.glob("*/*.parquet"))
    invalid_file = (
        valid_file.with_name("short.parquet") if beside_good_files else valid_file
    )
    pq.write_table(pq.read_table(valid_file).drop_columns("state"), invalid_file)
    with pytest.raises(
        SchemaMismatchError, match="state should be string but is missing"
    ):
        read_verified(spark, str(input_dir), SMBS)


def test_type_mismatch_aborts_load_before_any_table_is_written(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path, {"raw_smbs": [smb()], "raw_invoices": [invoice()]}
    )
    path = next(tmp_path.glob("raw_invoices.parquet/*"))
    pq.write_table(
        pq.read_table(path).set_column(3, "invoice_amount", pa.array([1.5])), path
    )
    with pytest.raises(SchemaMismatchError, match="invoice_amount"):
        jobs.load_raw_tables(spark, input_dir, out)
    assert not open_table(spark, out, SMBS.name).exists


def test_initial_load_reports_constraint_violations_and_can_be_retried(
    spark, tmp_path, out
):
    tables = {
        "raw_smbs": [smb(), smb(), smb("s2", state="COL")],
        "raw_invoices": [
            invoice("i1", sent=None),
            invoice("i2", smb_id="unknown"),
            invoice("i3", smb_id=None),
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    with stopped_at("raw_invoices"):
        jobs.load_raw_tables(spark, input_dir, out)

    load_stats_df = jobs.load_raw_tables(spark, input_dir, out).filter(
        "column_name = 'state'"
    )

    assert shown(load_stats_df) == ["raw_smbs state 3 2 3"]
    report_df = open_table(spark, out, "broken_constraints").read()
    assert shown(report_df.filter("violations > 0")) == [
        "raw_invoices invoice_sent_at not_null 3 1 i1",
        "raw_invoices smb_id foreign_key 2 1 i2",
        "raw_smbs smb_id primary_key 3 2 s1",
        "raw_smbs state too_long 1 1 s2",
    ]
    assert report_df.count() == 46 and shown(report_df) == shown(
        jobs.broken_constraints(spark, input_dir)
    )


def test_interrupted_and_repeated_loads_write_each_row_exactly_once(
    spark, odd_dir, odd_tables, out
):
    with stopped_at("ledger/inbound_payment_events", after=True):
        jobs.load_payment_events(spark, odd_dir, out)
    with stopped_at("raw_invoices", entry=2, after=True):
        jobs.load_payment_events(spark, odd_dir, out)

    report_df = jobs.load_payment_events(spark, odd_dir, out)
    jobs.load_reconciliations(spark, odd_dir, out)

    assert_matches_sql_definition(report_df, "load_payment_events", odd_dir)
    assert_matches_sql_definition(read_raw(spark, out, EVENTS), "all_events", odd_dir)
    assert_matches_sql_definition(
        fct_invoices(spark, out), "rebuilt_fct_invoices", odd_dir
    )
    inbound_by_id = {
        row["delivery_id"]: row for row in odd_tables["inbound_payment_events"]
    }
    rejected_rows = (
        report_df.filter("outcome != 'loaded'").orderBy("delivery_id").collect()
    )
    quarantine_df = open_table(spark, out, "quarantine/inbound_payment_events").read()
    assert [row.asDict() for row in quarantine_df.orderBy("delivery_id").collect()] == [
        inbound_by_id[row.delivery_id] | {"outcome": row.outcome}
        for row in rejected_rows
    ]


def test_new_records_are_deduplicated_against_earlier_loads(spark, tmp_path, out):
    first_batch = {
        "inbound_smbs": [inbound_record(smb(size_tier="mid"), SMBS, "2026-04-05")],
        "inbound_invoices": [inbound_record(invoice("i1"), INVOICES)],
    }
    second_batch = {
        "inbound_smbs": [inbound_record(smb(size_tier="stale"), SMBS, "2026-04-04")],
        "inbound_invoices": [
            inbound_record(invoice(key), INVOICES) for key in ("i1", "i2")
        ],
    }
    jobs.load_invoices(spark, write_tables(tmp_path / "first", first_batch), out)
    report_df = jobs.load_invoices(
        spark, write_tables(tmp_path / "second", second_batch), out
    )
    assert shown(report_df, "invoice_id", "outcome") == ["i1 repeated_key", "i2 loaded"]

    assert jobs.load_invoices(
        spark, write_tables(tmp_path / "nothing", {}), out
    ).isEmpty()
    assert shown(read_raw(spark, out, INVOICES), "invoice_id") == ["i1", "i2"]
    assert shown(read_raw(spark, out, SMBS), "size_tier") == ["mid"]


def test_orphan_record_replaces_later_duplicate_once_parent_arrives(
    spark, tmp_path, out
):
    orphan = inbound_record(invoice(smb_id="late"), INVOICES, "2026-04-03")
    duplicate = inbound_record(invoice(smb_id=None), INVOICES, "2026-04-04")
    input_dir = write_tables(tmp_path / "in", {"inbound_invoices": [orphan, duplicate]})
    assert shown(jobs.load_invoices(spark, input_dir, out), "outcome") == [
        "loaded",
        "no_parent",
    ]

    append_parquet_file(
        input_dir, "inbound_smbs", [inbound_record(smb("late"), SMBS, "2026-04-05")]
    )
    jobs.load_invoices(spark, input_dir, out)

    assert shown(read_raw(spark, out, INVOICES), "invoice_id", "smb_id") == ["i1 late"]
    quarantine_df = open_table(spark, out, "quarantine/inbound_invoices").read()
    assert shown(quarantine_df, "smb_id", "outcome") == ["None repeated_key"]


def test_load_rejects_output_dir_equal_to_input_dir(spark, tmp_path):
    with pytest.raises(ValueError, match="another folder"):
        jobs.load_smbs(spark, str(tmp_path), f"{tmp_path}/")


def test_interleaved_loads_and_repairs_do_not_overwrite_each_other(
    spark, tmp_path, out
):
    def get_table_versions():
        return [
            open_table(spark, out, table.name).folders
            for table in (SMBS, INVOICES, EVENTS)
        ]

    captures = [event("captured", interchange_fee=5000)]
    captures += [event("captured", "2025-09-01", smb_id=None)]
    tables = {"raw_smbs": [smb()], "raw_invoices": [invoice()], EVENTS.name: captures}
    input_dir = write_tables(tmp_path / "in", tables)
    jobs.load_raw_tables(spark, input_dir, out)
    backfill_churn(spark, out, out)
    repair_fee_scale(spark, out, out)
    repaired_versions = get_table_versions()

    jobs.load_payment_events(spark, input_dir, out)
    assert get_table_versions() == repaired_versions

    append_parquet_file(input_dir, SMBS.inbound_name, [inbound_record(smb("s2"), SMBS)])
    new_event = inbound_record(event("captured", interchange_fee=300), EVENTS)
    append_parquet_file(input_dir, EVENTS.inbound_name, [new_event])
    jobs.load_payment_events(spark, input_dir, out)
    repair_fee_scale(spark, out, out)
    jobs.load_payment_events(spark, input_dir, out)
    assert shown(read_raw(spark, out, SMBS), "churned_at") == [
        "2025-04-03 00:00:00",
        "None",
    ]
    assert shown(read_raw(spark, out, EVENTS), "interchange_fee") == [
        "3.0000",
        "50.0000",
        "None",
    ]


def test_rejects_raw_table_modified_since_initial_load(spark, tmp_path, out):
    input_dir = write_tables(tmp_path / "in", {"raw_invoices": [invoice()]})
    jobs.load_invoices(spark, input_dir, out)
    append_parquet_file(input_dir, INVOICES.name, [invoice("i2")])
    with pytest.raises(ChangedInputError, match="raw_invoices"):
        jobs.load_invoices(spark, input_dir, out)
