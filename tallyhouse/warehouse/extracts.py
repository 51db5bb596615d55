"""Row-numbered extracts for downstream systems, built directly from the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type
from tallyhouse.operators.ordering import order_rows, row_number


def activated_smbs(smbs: DataFrame) -> DataFrame:
    """Return activated SMBs with a ``position`` row number, ordered by activation time."""
    activated = smbs.filter(F.isnotnull("activated_at"))
    extract = activated.select("smb_id", "industry", "size_tier", "activated_at")
    return _with_position(extract, "activated_at", "smb_id")


def captured_events(events: DataFrame) -> DataFrame:
    """Return capture events with a ``position`` row number, ordered by event time."""
    extract = events.filter(is_type("captured")).select(
        "event_id", "invoice_id", "amount", "event_ts"
    )
    return _with_position(extract, "event_ts", "event_id")


def _with_position(df: DataFrame, *order_by: str) -> DataFrame:
    return order_rows(df, order_by).with_running(position=row_number()).rows()
