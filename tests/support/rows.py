"""Raw row builders with valid defaults, so each test sets only the fields it cares about.

All rows are synthetic test data.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tallyhouse.sources.schemas import (
    DATE,
    DELIVERED_TABLES,
    RAW_TABLES,
    TIME,
    TableSpec,
)
from tallyhouse.warehouse.models import Warehouse

Row = dict[str, Any]

SCHEMAS = {table.name: table.schema for table in RAW_TABLES} | {
    table.inbound_name: table.inbound_schema for table in DELIVERED_TABLES
}

_id_counter = count(1)


def smb(smb_id: str = "s1", enrolled_at: str = "2025-01-10", **values: Any) -> Row:
    defaults = {"activated_at": enrolled_at, "industry": "retail", "size_tier": "small"}
    return {"smb_id": smb_id, "enrolled_at": enrolled_at, **defaults, **values}


def acquisition(smb_id: str | None = "s1", **values: Any) -> Row:
    defaults = {"channel": "organic", "cost_usd": 50, "acquired_at": "2024-09-01"}
    return {
        "acquisition_id": f"a{next(_id_counter):06d}",
        "smb_id": smb_id,
        **defaults,
        **values,
    }


def invoice(invoice_id: str = "i1", sent: str = "2025-02-01", **values: Any) -> Row:
    defaults = {"smb_id": "s1", "payer_id": "p1", "invoice_amount": 100}
    return {"invoice_id": invoice_id, "invoice_sent_at": sent, **defaults, **values}


def event(
    event_type: str | None, at: str | datetime = "2025-02-02", **values: Any
) -> Row:
    defaults = {
        "invoice_id": "i1",
        "smb_id": "s1",
        "virtual_card_id": "c1",
        "amount": 100,
    }
    base_fields = {
        "event_id": f"e{next(_id_counter):06d}",
        "event_type": event_type,
        "event_ts": at,
    }
    return {**base_fields, **defaults, **values}


def entry(
    status: str | None, at: str = "2025-02-03", received: Any = 100, **values: Any
) -> Row:
    return {
        "reconciliation_id": f"r{next(_id_counter):06d}",
        "invoice_id": "i1",
        "payment_amount_received": received,
        "reconciled_at": at,
        "reconciliation_status": status,
        **values,
    }


def inbound_record(
    record: Row, table: TableSpec, received_at: Any = "2026-04-03", **text: Any
) -> Row:
    """Serialize the record to well-formed strings, applying the overrides in ``text`` verbatim."""
    typed_row = _cast_row(record, table.schema)
    serialized = {
        name: None if value is None else str(value) for name, value in typed_row.items()
    }
    return {
        "delivery_id": next(_id_counter),
        "received_at": received_at,
        **serialized,
        **text,
    }


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Row | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def create_warehouse(spark: SparkSession, **rows: list[Row]) -> Warehouse:
    """Build a warehouse from rows keyed by table subject, e.g. ``smbs``. Other tables are empty."""
    raw_dfs = {
        table: create_df(spark, table.schema, rows.get(table.subject, ()))
        for table in RAW_TABLES
    }
    return Warehouse(spark, raw_dfs)


def write_tables(input_dir: Path, tables: Mapping[str, list[Row]]) -> str:
    """Write all ten input tables and return the directory path. Omitted tables are empty."""
    for table_name in SCHEMAS:
        append_parquet_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)


def append_parquet_file(
    input_dir: Path | str, table_name: str, rows: list[Row]
) -> None:
    table_dir = Path(input_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores "_"-prefixed files, so a running stream never sees a partially written file.
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), table_dir / "_incoming")
    (table_dir / "_incoming").rename(table_dir / f"part-{next(_id_counter)}.parquet")


def _to_arrow_table(rows: Iterable[Row], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [_cast_row(row, schema) for row in rows], to_arrow_schema(schema)
    )


def _cast_row(row: Row, schema: StructType) -> Row:
    typed_row = {}
    for name, value in row.items():
        data_type = schema[name].dataType
        if isinstance(value, str) and data_type in (TIME, DATE):
            value = (datetime if data_type == TIME else date).fromisoformat(value)
        elif value is not None and isinstance(data_type, DecimalType):
            value = Decimal(value)
        typed_row[name] = value
    return typed_row
