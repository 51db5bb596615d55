"""Incremental models must match a full rebuild, however runs are batched or interrupted."""

from datetime import datetime
from functools import partial

import pytest

from tallyhouse.incremental import jobs
from tallyhouse.sources.schemas import EVENTS, INVOICES, RECONCILIATIONS, SMBS
from tallyhouse.sources.tables import open_table
from tests.support.faults import stopped_at
from tests.support.plans import rows_given_to, table_traffic
from tests.support.results import shown
from tests.support.rows import (
    append_parquet_file,
    inbound_record,
    entry,
    event,
    invoice,
    smb,
    write_tables,
)

# (job, target table, SQL definition of the table's full rebuild)
INCREMENTAL_MODELS = [
    (jobs.merge_fct_invoices, "fct_invoices", "rebuilt_fct_invoices"),
    (
        jobs.merge_fct_payment_lifecycle,
        "fct_payment_lifecycle",
        "rebuilt_fct_payment_lifecycle",
    ),
    (
        jobs.sync_exception_queue,
        "mart_reconciliation_exceptions",
        "rebuilt_exception_queue",
    ),
    (jobs.restate_card_mart, "mart_virtual_card_lifecycle", "rebuilt_card_mart"),
    (jobs.dim_smb_history, "dim_smb_history", "dim_smb_history"),
]


@pytest.fixture(scope="module")
def two_runs(odd_tables, tmp_path_factory):
    """Return two input directories that split the inbound records partway through a day."""

    def select_batch(is_late):
        cutoff = datetime(2026, 4, 4, 6)
        return {
            name: [
                r
                for r in rows
                if "received_at" not in r or (r["received_at"] >= cutoff) == is_late
            ]
            for name, rows in odd_tables.items()
        }

    return [
        write_tables(tmp_path_factory.mktemp("run"), select_batch(is_late))
        for is_late in (False, True)
    ]


def test_merge_applies_daily_batches_and_resumes_after_failure(spark, tmp_path, out):
    tables = {
        "raw_smbs": [smb()],
        "inbound_invoices": [inbound_record(invoice(), INVOICES, "2026-04-04")],
        "inbound_payment_events": [
            inbound_record(event("captured"), EVENTS, "2026-04-03"),
            inbound_record(event("chargeback"), EVENTS, "2026-04-05"),
        ],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    with stopped_at("current/fct_invoices", entry=4):
        jobs.merge_fct_invoices(spark, input_dir, out)
    fact_table = open_table(spark, out, "current/fct_invoices")
    assert list(fact_table.notes["applied_days"]) == ["2026-04-03", "2026-04-04"]
    assert shown(fact_table.read(), "invoice_outcome") == ["captured"]

    changes_df = jobs.merge_fct_invoices(spark, input_dir, out)

    assert shown(changes_df, "invoice_outcome", "change") == ["chargebacked inserted"]


def test_reissue_updates_card_without_new_events(spark, tmp_path):
    tables = {
        "raw_invoices": [invoice()],
        "raw_payment_events": [event("vc_issued"), event("expired")],
        "inbound_payment_events": [
            inbound_record(event("reissued", virtual_card_id="c2"), EVENTS)
        ],
    }
    changes_df = jobs.merge_fct_payment_lifecycle(spark, write_tables(tmp_path, tables))
    columns = ("virtual_card_id", "invoice_had_reissue", "change")
    assert shown(changes_df, *columns) == ["c1 True updated", "c2 True inserted"]


def test_queue_sync_opens_closes_and_reclassifies_exceptions(spark, tmp_path):
    smb_by_invoice = {"booked": "s1", "new_smb": "s2", "short": "s1", "stays": "s1"}
    status_by_invoice = {"booked": "matched", "short": "partial", "stays": "matched"}
    tables = {
        "raw_smbs": [smb()],
        "raw_invoices": [
            invoice(key, smb_id=smb_id) for key, smb_id in smb_by_invoice.items()
        ],
        "raw_payment_events": [
            event("captured", invoice_id=key) for key in smb_by_invoice
        ],
        "raw_reconciliations": [entry("unmatched", invoice_id="stays")],
        "inbound_smbs": [inbound_record(smb("s2"), SMBS)],
        "inbound_reconciliations": [
            inbound_record(entry(status, invoice_id=key), RECONCILIATIONS)
            for key, status in status_by_invoice.items()
        ],
    }
    changes_df = jobs.sync_exception_queue(spark, write_tables(tmp_path, tables))
    expected = ["booked closed", "new_smb opened", "short retyped"]
    assert shown(changes_df, "invoice_id", "change") == expected


def test_restatement_rewrites_only_changed_partitions_and_drops_empty_ones(
    spark, tmp_path, out
):
    issued_at = {"idle": "2025-01-05", "moved": "2025-03-05", "noted": "2025-04-05"}
    events = [
        event("vc_issued", ts, virtual_card_id=card_id)
        for card_id, ts in issued_at.items()
    ]
    tables = {
        "raw_smbs": [smb()],
        "raw_invoices": [invoice()],
        "raw_payment_events": events,
    }
    input_dir = write_tables(tmp_path / "in", tables)
    jobs.restate_card_mart(spark, input_dir, out)
    old_partitions = open_table(spark, out, "current/mart_virtual_card_lifecycle").parts
    late_events = [
        event("vc_issued", "2025-02-05", virtual_card_id="moved"),
        event("authorized", virtual_card_id="noted"),
    ]
    append_parquet_file(
        input_dir,
        EVENTS.inbound_name,
        [inbound_record(row, EVENTS) for row in late_events],
    )

    report_df = jobs.restate_card_mart(spark, input_dir, out)

    new_partitions = open_table(spark, out, "current/mart_virtual_card_lifecycle").parts
    assert shown(report_df.filter("restated"), "issue_month") == [
        "2025-02-01",
        "2025-03-01",
    ]
    assert sorted(new_partitions) == ["2025-01-01", "2025-02-01", "2025-04-01"]
    assert all(
        new_partitions[month] == old_partitions[month]
        for month in ("2025-01-01", "2025-04-01")
    )


def test_restatement_moves_card_out_of_partition_from_earlier_run(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in", {"raw_smbs": [smb()], "raw_invoices": [invoice()]}
    )
    append_parquet_file(
        input_dir,
        EVENTS.inbound_name,
        [inbound_record(event("vc_issued", "2025-03-05"), EVENTS)],
    )
    jobs.restate_card_mart(spark, input_dir, out)
    append_parquet_file(
        input_dir,
        EVENTS.inbound_name,
        [inbound_record(event("vc_issued", "2025-02-05"), EVENTS)],
    )

    with stopped_at("restatement/cards", entry=3, after=True):
        jobs.restate_card_mart(spark, input_dir, out)
    jobs.restate_card_mart(spark, input_dir, out)

    mart_df = open_table(spark, out, "current/mart_virtual_card_lifecycle").read()
    assert shown(mart_df, "issue_month", "total_vcs") == ["2025-02-01 1"]


def test_merge_io_does_not_grow_with_fact_table_history(spark, tmp_path):
    def measure_merge_io(num_months):
        sent_dates = [
            datetime(2025 - offset // 12, 12 - offset % 12, 1)
            for offset in range(num_months)
        ]
        invoices = [
            invoice(f"{m}-{n}", day)
            for m, day in enumerate(sent_dates)
            for n in range(20)
        ]
        input_dir = write_tables(tmp_path / str(num_months), {"raw_invoices": invoices})
        jobs.merge_fct_invoices(spark, input_dir, f"{input_dir}-out")
        new_event = inbound_record(event("captured", invoice_id="0-0"), EVENTS)
        append_parquet_file(input_dir, EVENTS.inbound_name, [new_event])
        with table_traffic(f"{input_dir}-out/current/fct_invoices") as io_metrics:
            assert (
                jobs.merge_fct_invoices(spark, input_dir, f"{input_dir}-out").count()
                == 1
            )
        return io_metrics

    baseline_io = measure_merge_io(3)
    assert baseline_io == measure_merge_io(30) and baseline_io["rows_written"] == 20


def test_multi_day_merge_rewrites_unchanged_cards_once(spark, tmp_path, out):
    issue_events = [event("vc_issued", virtual_card_id=f"c{n}") for n in range(50)]
    tables = {"raw_invoices": [invoice()], EVENTS.name: issue_events}
    input_dir = write_tables(tmp_path / "in", tables)
    jobs.merge_fct_payment_lifecycle(spark, input_dir, out)
    new_events = [
        inbound_record(event("declined"), EVENTS, f"2026-04-0{day}")
        for day in (3, 4, 5)
    ]
    append_parquet_file(input_dir, EVENTS.inbound_name, new_events)

    with (
        table_traffic(f"{out}/current/fct_payment_lifecycle") as io_metrics,
        rows_given_to(spark, "groupBy", "before", "after") as diff_row_counts,
    ):
        changes_df = jobs.merge_fct_payment_lifecycle(spark, input_dir, out)

    assert shown(changes_df, "virtual_card_id", "event_count", "change") == [
        "c1 4 updated"
    ]
    assert (io_metrics["rows_written"], diff_row_counts) == (49 + len(new_events), [2])


def test_card_changing_partition_within_one_run_is_not_duplicated(spark, tmp_path, out):
    new_events = [
        inbound_record(event("vc_issued", "2025-03-05"), EVENTS, "2026-04-03"),
        inbound_record(event("vc_issued", "2025-02-05"), EVENTS, "2026-04-04"),
    ]
    input_dir = write_tables(
        tmp_path / "in", {"raw_invoices": [invoice()], EVENTS.inbound_name: new_events}
    )
    jobs.merge_fct_payment_lifecycle(spark, input_dir, out)

    fact_df = open_table(spark, out, "current/fct_payment_lifecycle").read()
    assert shown(fact_df, "issued_at", "event_count") == ["2025-02-05 00:00:00 2"]


def test_unchanged_invoices_are_rewritten_once_and_excluded_from_diff(
    spark, tmp_path, out
):
    input_dir = write_tables(
        tmp_path / "in", {"raw_invoices": [invoice(f"i{n}") for n in range(50)]}
    )
    jobs.merge_fct_invoices(spark, input_dir, out)
    new_events = [
        inbound_record(event("captured"), EVENTS, f"2026-04-0{day}")
        for day in (3, 4, 5)
    ]
    append_parquet_file(input_dir, EVENTS.inbound_name, new_events)

    with (
        table_traffic(f"{out}/current/fct_invoices") as io_metrics,
        rows_given_to(spark, "groupBy", "before", "after") as diff_row_counts,
    ):
        changes_df = jobs.merge_fct_invoices(spark, input_dir, out)

    assert shown(changes_df, "invoice_id", "invoice_outcome", "change") == [
        "i1 captured updated"
    ]
    assert (io_metrics["rows_written"], diff_row_counts) == (49 + len(new_events), [2])
