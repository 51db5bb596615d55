"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tallyhouse.ingest.jobs import load_payment_events, load_raw_tables
from tallyhouse.quality.jobs import repair_fee_scale
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import open_table
from tallyhouse.streaming import jobs
from tallyhouse.streaming.runner import TriggerConfig
from tests.support.faults import stopped_at
from tests.support.plans import table_traffic
from tests.support.results import assert_matches_sql_definition, shown
from tests.support.rows import (
    append_parquet_file,
    inbound_record,
    event,
    invoice,
    write_tables,
)

STREAMING_SOURCE_TABLES = (
    "raw_payment_events",
    "raw_reconciliations",
    "inbound_payment_events",
)
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

OUTPUT_TABLE_BY_JOB = {
    "stream_event_ingest": "new_events",
    "stream_card_lifecycle": "cards",
    "stream_hourly_volume": "hourly_volume",
    "stream_defect_alerts": "defect_alerts",
    "stream_reconciliation_match": "capture_matches",
    "stream_activity_spells": "activity_spells",
    "stream_decline_bursts": "decline_bursts",
}


@pytest.mark.parametrize(("name", "table"), OUTPUT_TABLE_BY_JOB.items())
def test_output_is_exactly_once_after_crash_before_or_after_commit(
    spark, odd_tables, odd_dir, tmp_path, out, name, table
):
    job = getattr(jobs, name)
    sources = (
        STREAMING_SOURCE_TABLES[2:]
        if name == "stream_event_ingest"
        else STREAMING_SOURCE_TABLES[:2]
    )
    input_dir = write_tables(
        tmp_path / "in", odd_tables | {s: odd_tables[s][::3] for s in sources}
    )

    def append_batch(offset):
        for source in sources:
            append_parquet_file(input_dir, source, odd_tables[source][offset::3])

    append_batch(1)
    with stopped_at(f"live/{table}", entry=2, after=True):
        job(spark, input_dir, out, pace=ONE_FILE_PER_BATCH)
    append_batch(2)
    with stopped_at(f"live/{table}", entry=3):
        job(spark, input_dir, out, pace=ONE_FILE_PER_BATCH)

    assert_matches_sql_definition(
        job(spark, input_dir, out, pace=ONE_FILE_PER_BATCH), name, odd_dir
    )


def test_late_issuance_retracts_alert(spark, tmp_path, out):
    input_dir = write_tables(tmp_path / "in", {EVENTS.name: [event("authorized")]})
    assert shown(jobs.stream_defect_alerts(spark, input_dir, out), "subject_id") == [
        "c1"
    ]
    append_parquet_file(input_dir, EVENTS.name, [event("vc_issued")])
    assert jobs.stream_defect_alerts(spark, input_dir, out).isEmpty()


def test_late_capture_in_file_with_old_mtime_merges_activity_spells(
    spark, tmp_path, out
):
    initial_events = [event("captured", "2025-01-01"), event("captured", "2025-05-01")]
    input_dir = write_tables(tmp_path / "in", {EVENTS.name: initial_events})
    assert jobs.stream_activity_spells(spark, input_dir, out).count() == 2

    append_parquet_file(input_dir, EVENTS.name, [event("captured", "2025-03-02")])
    for file in Path(input_dir).glob("*/*.parquet"):
        os.utime(file, (1e9, 1e9))

    assert shown(jobs.stream_activity_spells(spark, input_dir, out)) == [
        "s1 2025-01-01 00:00:00 2025-05-01 00:00:00 3 300.00"
    ]


def test_malformed_record_is_quarantined_once_with_raw_values(spark, tmp_path, out):
    # The amount is deliberately corrupted for this test.
    malformed_record = inbound_record(event("captured"), EVENTS, amount="1,50")
    input_dir = write_tables(tmp_path / "in", {EVENTS.inbound_name: [malformed_record]})
    append_parquet_file(input_dir, EVENTS.inbound_name, [malformed_record])

    assert jobs.stream_event_ingest(
        spark, input_dir, out, pace=ONE_FILE_PER_BATCH
    ).isEmpty()

    quarantine_df = open_table(spark, out, "live/rejected_events").read()
    assert shown(quarantine_df, "amount", "reason") == ["1,50 malformed"]


def test_interval_trigger_processes_new_files_until_stopped(spark, tmp_path, out):
    def wait_for_status(status):
        for _ in range(300):
            table = open_table(spark, out, "live/cards")
            if table.exists and shown(table.read(), "final_status") == [status]:
                return
            time.sleep(0.2)
        pytest.fail(f"the card never became {status}")

    input_dir = write_tables(tmp_path / "in", {EVENTS.name: [event("vc_issued")]})
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_card_lifecycle,
            spark,
            input_dir,
            out,
            TriggerConfig(1, "1 second"),
        )
        try:
            wait_for_status("in_flight")
            append_parquet_file(input_dir, EVENTS.name, [event("captured")])
            wait_for_status("captured")
        finally:
            for query in spark.streams.active:
                query.stop()
    assert shown(future.result(), "event_count") == ["2"]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "raw_payment_events.parquet").mkdir()
    assert jobs.stream_card_lifecycle(spark, str(tmp_path)).isEmpty()


def test_stream_raises_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_payment_events"):
        jobs.stream_defect_alerts(spark, str(tmp_path / "nowhere"))


def test_stream_reads_appends_to_stored_table_but_rejects_rewrites(
    spark, tmp_path, out
):
    tables = {
        "raw_invoices": [invoice()],
        EVENTS.name: [event("vc_issued")],
        EVENTS.inbound_name: [inbound_record(event("captured"), EVENTS)],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    stored_dir = str(tmp_path / "stored")
    for load_job, expected in [
        (load_raw_tables, "in_flight 1"),
        (load_payment_events, "captured 2"),
    ]:
        load_job(spark, input_dir, stored_dir)
        cards_df = jobs.stream_card_lifecycle(spark, stored_dir, out)
        assert shown(cards_df, "final_status", "event_count") == [expected]

    repair_fee_scale(spark, stored_dir, stored_dir)
    with pytest.raises(ValueError, match="rewritten"):
        jobs.stream_card_lifecycle(spark, stored_dir, out)


def test_io_per_batch_does_not_grow_with_history(spark, tmp_path, out):
    def measure_io(batch_ids):
        for batch_id in batch_ids:
            day = f"{2020 + batch_id // 24}-{batch_id // 2 % 12 + 1:02d}-0{batch_id % 2 + 1}"
            append_parquet_file(
                input_dir,
                EVENTS.name,
                [event("captured", f"{day} 0{h}:00") for h in range(10)],
            )
        with table_traffic(f"{out}/live/hourly_volume") as io_stats:
            result_df = jobs.stream_hourly_volume(
                spark, input_dir, out, ONE_FILE_PER_BATCH
            )
        # Exclude the final full-table read that the job makes to return its result.
        io_stats["files_read"] -= len(result_df.inputFiles())
        return io_stats

    input_dir = write_tables(tmp_path / "in", {})
    _, sixth_batch_io, _, sixtieth_batch_io = map(
        measure_io, [range(5), [5], range(6, 59), [59]]
    )
    assert sixth_batch_io == sixtieth_batch_io == {"files_read": 1, "rows_written": 20}
