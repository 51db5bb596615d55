"""Schemas of the six raw tables: columns, constraints, primary keys and parent tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()


@dataclass(frozen=True)
class Field:
    name: str
    type: DataType
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A raw table definition.

    The first field is the primary key. A child's foreign key has the same name as its parent's
    primary key.
    """

    subject: str
    fields: tuple[Field, ...]
    parent: TableSpec | None = None

    @property
    def name(self) -> str:
        return f"raw_{self.subject}"

    @property
    def inbound_name(self) -> str:
        return f"inbound_{self.subject}"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def inbound_schema(self) -> StructType:
        """The delivery ID and arrival time, followed by each column as an unvalidated string."""
        envelope = [
            StructField("delivery_id", LongType()),
            StructField("received_at", TIME),
        ]
        return StructType(envelope + [StructField(name, TEXT) for name in self.columns])


SMBS = TableSpec(
    "smbs",
    (
        Field("smb_id", TEXT, 20, required=True),
        Field("business_name", TEXT, 200),
        Field("industry", TEXT, 50),
        Field("state", TEXT, 2),
        Field("enrolled_at", TIME, required=True),
        Field("activated_at", TIME),
        Field("churned_at", TIME),
        Field("size_tier", TEXT, 10),
    ),
)

ACQUISITIONS = TableSpec(
    "acquisitions",
    (
        Field("acquisition_id", TEXT, 20, required=True),
        Field("smb_id", TEXT, 20),
        Field("channel", TEXT, 30),
        Field("campaign", TEXT, 100),
        Field("cost_usd", DecimalType(10, 2)),
        Field("acquired_at", TIME, required=True),
    ),
    parent=SMBS,
)

RATES = TableSpec(
    "interchange_rates",
    (
        Field("rate_id", TEXT, 20, required=True),
        Field("card_network", TEXT, 20),
        Field("industry", TEXT, 50),
        Field("rate_bps", IntegerType()),
        Field("effective_from", DATE),
    ),
)

INVOICES = TableSpec(
    "invoices",
    (
        Field("invoice_id", TEXT, 20, required=True),
        Field("smb_id", TEXT, 20),
        Field("payer_id", TEXT, 20),
        Field("invoice_amount", DecimalType(12, 2)),
        Field("invoice_sent_at", TIME, required=True),
        Field("due_date", DATE),
    ),
    parent=SMBS,
)

EVENTS = TableSpec(
    "payment_events",
    (
        Field("event_id", TEXT, 20, required=True),
        Field("invoice_id", TEXT, 20),
        Field("smb_id", TEXT, 20),
        Field("virtual_card_id", TEXT, 20),
        Field("event_type", TEXT, 20),
        Field("event_ts", TIME, required=True),
        Field("amount", DecimalType(12, 2)),
        Field("interchange_fee", DecimalType(12, 4)),
        Field("decline_reason", TEXT, 50),
        Field("chargeback_reason", TEXT, 50),
    ),
    parent=INVOICES,
)

RECONCILIATIONS = TableSpec(
    "reconciliations",
    (
        Field("reconciliation_id", TEXT, 20, required=True),
        Field("invoice_id", TEXT, 20),
        Field("payment_amount_received", DecimalType(12, 2)),
        Field("reconciled_at", TIME),
        Field("reconciliation_status", TEXT, 20),
        Field("source_system", TEXT, 20),
    ),
    parent=INVOICES,
)

# In dependency order: parent tables before their children.
RAW_TABLES = (SMBS, ACQUISITIONS, RATES, INVOICES, EVENTS, RECONCILIATIONS)
DELIVERED_TABLES = (SMBS, INVOICES, EVENTS, RECONCILIATIONS)
