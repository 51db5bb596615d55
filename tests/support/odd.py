"""Generate a small synthetic dataset of edge cases, including deliberately corrupted values.

Values are drawn from small pools so that ties, boundary values and duplicates are common. Keys are
skewed: one SMB, one invoice, one card and one payer each account for about a third of the rows
with that foreign key.
"""

import random
from datetime import datetime, timedelta
from typing import Any

from tallyhouse.sources.schemas import DELIVERED_TABLES, RAW_TABLES, TEXT, TableSpec
from tests.support.rows import Row, inbound_record

TABLE_SIZES = {
    "smbs": 40,
    "acquisitions": 60,
    "interchange_rates": 25,
    "invoices": 300,
    "payment_events": 2_500,
    "reconciliations": 400,
}

# Reporting period boundaries, New York DST transitions, and dates 60 days apart.
ANCHOR_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "2023-12-31 23:59:59",
        "2024-10-01",
        "2024-11-30",
        "2025-01-29",
        "2025-03-09 02:30",
        "2025-05-08 02:30",
        "2025-06-30 23:00",
        "2025-08-15",
        "2025-11-02 01:30",
        "2025-12-01",
        "2026-01-30",
        "2026-03-01",
        "2026-03-27",
        "2026-03-31",
        "2026-05-01",
        "2028-01-01",
    )
]
OFFSET_SECONDS = (
    -1,
    0,
    0,
    0,
    1,
    120,
    121,
    240,
    900,
    3_600,
    96 * 3_600,
    96 * 3_600 + 1,
    15 * 86_400,
)

AMOUNTS = (
    "100",
    "100",
    "100",
    "100",
    "98",
    "97.99",
    "0.01",
    "0",
    "-40.5",
    "250000.55",
    None,
)
FEES = (
    "2.5",
    "2.5",
    "1.94",
    "10",
    "10.0001",
    "250",
    "25000.005",
    "99999999.9999",
    "-3",
    "0",
    None,
)
INDUSTRIES = ("retail", "Retail", "RETAIL", "retail ", "CAFÉS", "cafés", "", None)
EVENT_TYPES = (
    *("vc_issued", "captured", "declined") * 5,
    *("authorized", "expired", "reissued") * 2,
    *(
        "chargeback",
        "Captured",
        "VC_ISSUED",
        "captured ",
        "refunded",
        "a>b",
        "",
        None,
        None,
    ),
)
CORRUPT_VALUES = (
    None,
    "",
    " 12.50",
    "1e3",
    "+5",
    ".5",
    "5.",
    "١٢",
    "12.50\n",
    "0.005",
    "-0.00499",
    "007",
    "9999999999.995",
    "9999999999.994",
    "9" * 60,
    "2026-04-31",
    "2026-4-3",
    "0000-01-01",
    "2026-02-29 10:00:00",
    "2026-04-03T10:00:00",
    "2026-04-03 24:00:00",
    "2026-04-03 10:00:60",
    "2026-04-03 10:00:00\n",
    "2026-04-03 10:00:00.5",
    "0000-01-01 00:00:00",
)
CORRUPT_TEXTS = (None, "", "x" * 21, "😀" * 20, "😀" * 2, "y" * 4_100)


class EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)

    def tables(self) -> dict[str, list[Row]]:
        raw_tables = {
            t.name: [self._record(t, n) for n in range(TABLE_SIZES[t.subject])]
            for t in RAW_TABLES
        }
        raw_tables["raw_payment_events"][0]["event_id"] = "fixevt_0999990"
        raw_tables["raw_payment_events"][1]["event_id"] = "fixevt_99999999x"
        for row in raw_tables["raw_payment_events"][::7]:
            row["event_ts"] += timedelta(microseconds=self._pick(1, 500_000, 999_999))
        return raw_tables | {
            table.inbound_name: self._deliveries(table) for table in DELIVERED_TABLES
        }

    def _record(self, table: TableSpec, record_id: int) -> Row:
        values = getattr(self, f"_{table.subject}")()
        return dict(
            zip(table.columns, (f"{table.key[0]}{record_id}", *values), strict=True)
        )

    def _smbs(self) -> tuple:
        return (
            self._pick(" Acme ", "\tTab ", "株式会社", "", None),
            self._pick(*INDUSTRIES),
            self._pick("co", "CO", "ny", None),
            self._time(),
            self._pick(self._time(), self._time(), self._time(), None),
            self._pick(self._time(), None, None),
            self._pick("small", "mid", "large", "Large", None),
        )

    def _acquisitions(self) -> tuple:
        return (
            self._id("s", 44),
            self._pick(
                "organic", "Webinar", "webinar", "paid_search", "direct_sales ", None
            ),
            self._pick("spring", "Spring", None),
            self._pick("420", "15.55", "0", "-5", None),
            self._time(),
        )

    def _interchange_rates(self) -> tuple:
        return (
            self._pick("visa", "VISA", "mastercard", "other", None),
            self._pick(*INDUSTRIES),
            self._pick(194, 250, 251, 0, None),
            self._pick(*[anchor.date() for anchor in ANCHOR_TIMESTAMPS[1::4]], None),
        )

    def _invoices(self) -> tuple:
        due_date = self._pick(self._time().date(), self._time().date(), None)
        return (
            self._id("s", 44),
            self._id("p", 200),
            self._pick(*AMOUNTS),
            self._time(),
            due_date,
        )

    def _payment_events(self) -> tuple:
        return (
            self._id("i", 360),
            self._id("s", 44),
            self._id("c", 500),
            self._pick(*EVENT_TYPES),
            self._time(),
            self._pick(*AMOUNTS),
            self._pick(*FEES),
            self._pick("funds", " Funds ", " ", None),
            self._pick("fraud", "Émigré", None),
        )

    def _reconciliations(self) -> tuple:
        return (
            self._id("i", 360),
            self._pick(*AMOUNTS),
            self._pick(self._time(), self._time(), self._time(), None),
            self._pick(
                "matched", "Matched", "partial", "PARTIAL", "unmatched", "pending", None
            ),
            self._pick("manual", "Manual", "bank_feed", None),
        )

    def _deliveries(self, table: TableSpec) -> list[Row]:
        table_size, rows = TABLE_SIZES[table.subject], []
        for _ in range(240):
            record_id = self._pick(
                table_size,
                *[
                    self._random.randrange(table_size - 15, table_size + 70)
                    for _ in "ab"
                ],
            )
            received_at = datetime(
                2026, 4, self._pick(3, 4, 6), self._random.randrange(12)
            )
            corrupted_fields = {
                field.name: self._pick(
                    *(CORRUPT_TEXTS if field.type == TEXT else CORRUPT_VALUES)
                )
                for field in table.fields
                if self._random.random() < 0.06
            }
            row = inbound_record(
                self._record(table, record_id), table, received_at, **corrupted_fields
            )
            rows += [row] * self._pick(1, 1, 1, 2)
        self._random.shuffle(rows)
        return rows

    def _id(self, prefix: str, cardinality: int) -> str | None:
        draw = self._random.random()
        if draw < 0.05:
            return None
        return f"{prefix}{7 if draw < 0.38 else self._random.randrange(cardinality)}"

    def _time(self) -> datetime:
        return self._pick(*ANCHOR_TIMESTAMPS) + timedelta(
            seconds=self._pick(*OFFSET_SECONDS)
        )

    def _pick(self, *choices: Any) -> Any:
        return self._random.choice(choices)
