"""Metrics on late and out-of-order records, used to decide when a day's figures are final."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import MICROS_PER_HOUR, day_of, micros_between, month_of
from tallyhouse.ingest.deliveries import ARRIVAL_ORDER
from tallyhouse.ingest.validation import TIMESTAMP_PATTERN
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import order_rows, running_max
from tallyhouse.session import scratch_table
from tallyhouse.sources.files import RawTables
from tallyhouse.sources.schemas import EVENTS, INVOICES, RECONCILIATIONS, TableSpec

# The event-time column of each table.
EVENT_TIME_COLUMNS = {
    INVOICES: "invoice_sent_at",
    EVENTS: "event_ts",
    RECONCILIATIONS: "reconciled_at",
}


def delivery_lateness(
    inbound: Mapping[TableSpec, DataFrame], raw: RawTables
) -> DataFrame:
    """Aggregate delays by table and arrival date, using the first delivery of each new record.

    A record is out of order if one with a later event time was received strictly before it. Records
    received together are sorted by event time, so that none makes another count as out of order.
    """
    arrivals = union_by_name(
        _get_first_arrivals(inbound[table], raw[table], table)
        for table in EVENT_TIME_COLUMNS
    )
    event_time = F.col("time")
    received_at = F.col("received_at")
    valid_event_time = F.when(event_time <= received_at, event_time)
    delay_micros = micros_between(valid_event_time, received_at)
    return (
        order_rows(
            scratch_table(arrivals),
            ["received_at", "time", "delivery_id"],
            ["table_name"],
        )
        .with_running(latest=running_max(valid_event_time))
        .rows()
        .groupBy("table_name", day_of(received_at).alias("received_date"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(event_time.isNull()).alias("undated"),
            F.count_if(event_time > received_at).alias("ahead"),
            F.count(valid_event_time).alias("measured"),
            *[
                F.count_if(delay_micros > hours * MICROS_PER_HOUR).alias(
                    f"over_{hours}h"
                )
                for hours in (1, 24)
            ],
            F.count_if(day_of(valid_event_time) < month_of(received_at)).alias(
                "earlier_month"
            ),
            F.count_if(valid_event_time < F.col("latest")).alias("out_of_order"),
            (F.max(delay_micros) / MICROS_PER_HOUR).alias("max_delay_hours"),
        )
    )


def _get_first_arrivals(
    deliveries: DataFrame, existing: DataFrame, table: TableSpec
) -> DataFrame:
    key = table.key
    raw_time = F.col(EVENT_TIME_COLUMNS[table])
    event_time = F.when(
        raw_time.rlike(TIMESTAMP_PATTERN), raw_time.try_cast("timestamp_ntz")
    ).alias("time")
    return (
        deliveries.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(F.struct(*ARRIVAL_ORDER, event_time)).alias("first"))
        .join(
            existing.join(deliveries.select(key).distinct(), key, "left_semi"),
            key,
            "left_anti",
        )
        .select(F.lit(table.inbound_name).alias("table_name"), "first.*")
    )
