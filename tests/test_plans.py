"""Tests for the build, repair cycle, daily run, exports and ad-hoc SQL."""

from dataclasses import replace

import pytest
from tallyhouse.ingest.jobs import load_raw_tables
from tallyhouse.sources.exports import read_export, write_export
from tallyhouse.sources.schemas import EVENTS, RAW_TABLES, SMBS
from tests.support.faults import stopped_at
from tests.support.rows import (
    event,
    create_df,
    invoice,
    smb,
)

# One card with a missing issuance event, a fee 10,000 times too large and an inactive SMB.
INVALID_ROWS_BY_TABLE = {
    "raw_smbs": [smb()],
    "raw_invoices": [invoice()],
    "raw_payment_events": [
        event("captured", event_id="fee", interchange_fee=20_000),
        event("reissued", "2025-09-01", smb_id=None, virtual_card_id="c2"),
        event("captured", "2025-09-01", smb_id=None, virtual_card_id="c2"),
    ],
}


def test_export_round_trips_text_and_survives_interrupted_overwrite(spark, out):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        'a,"b"\\',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "é😀\t",
    ]
    df = create_df(
        spark, "text string, n int", [(text, n) for n, text in enumerate(texts)]
    )
    write_export(
        spark, {"names": df.repartitionByRange(3, "n").sortWithinPartitions("n")}, out
    )
    with stopped_at("exports", entry=2):
        write_export(spark, {"names": df.limit(1)}, out)

    exported_df = read_export(spark, out)["names"].orderBy("file", "line")
    assert [row.text for row in exported_df.collect()] == texts
