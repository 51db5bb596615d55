"""Validate and deduplicate deliveries, assigning each a load outcome.

SMB records are upserted: the latest valid delivery wins. All other tables are append-only: the
earliest valid delivery of a new key wins. Rows that share a ``delivery_id`` are exact duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.validation import (
    rejection_reason,
    cast_field,
    build_column_casts,
)
from tallyhouse.operators.joins import flag_key_exists, lookup
from tallyhouse.sources.schemas import SMBS, TableSpec

LOADED = "loaded"
NO_PARENT = "no_parent"
REPEATED_KEY = "repeated_key"
ARRIVAL_ORDER = ("received_at", "delivery_id")


def validate_smb_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop exact duplicates and add each delivery's ``outcome``, leaving values uncast."""
    return deliveries.distinct().withColumn(
        "outcome", F.coalesce(rejection_reason(SMBS), F.lit(LOADED))
    )


def validate_record_deliveries(
    deliveries: DataFrame, table: TableSpec, existing: DataFrame, parents: DataFrame
) -> DataFrame:
    """Drop exact duplicates and add each delivery's ``outcome``, leaving values uncast.

    ``existing`` holds the keys already in the table, and ``parents`` the keys of its parent table.
    """
    key, parent_key = table.key, table.parent.key
    is_orphan = F.isnotnull(parent_key) & ~F.col("has_parent")
    validated = flag_key_exists(
        deliveries.distinct(), parents, parent_key, "has_parent"
    ).withColumn(
        "outcome", F.coalesce(rejection_reason(table), F.when(is_orphan, NO_PARENT))
    )
    first_arrivals = (
        validated.filter(F.isnull("outcome"))
        .groupBy(key)
        .agg(F.min(F.struct(*ARRIVAL_ORDER))["delivery_id"].alias("first_delivery"))
        .join(
            existing.join(deliveries.select(key).distinct(), key, "left_semi"),
            key,
            "left_anti",
        )
    )
    dedup_outcome = (
        F.when(F.isnull("first_delivery"), "already_loaded")
        .when(F.col("first_delivery") != F.col("delivery_id"), REPEATED_KEY)
        .otherwise(LOADED)
    )
    return lookup(validated, first_arrivals, key).select(
        *deliveries.columns, F.coalesce("outcome", dedup_outcome).alias("outcome")
    )


def get_loaded_rows(outcomes: DataFrame, table: TableSpec) -> DataFrame:
    """Return the loaded deliveries, cast to the table's schema."""
    loaded = outcomes.filter(F.col("outcome") == LOADED)
    return loaded.withColumns(build_column_casts(table)).drop("outcome")


def get_rejected_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("outcome") != LOADED)


def build_load_report(outcomes: DataFrame, table: TableSpec) -> DataFrame:
    """Return each delivery's outcome and primary key, with typed values for the loaded ones."""
    is_loaded = F.col("outcome") == LOADED
    typed_columns = [
        F.when(is_loaded, cast_field(field)).alias(field.name)
        for field in table.fields[1:]
    ]
    return outcomes.select("delivery_id", "outcome", table.key, *typed_columns)


def get_latest_smbs(accepted: DataFrame) -> DataFrame:
    """Return the latest accepted delivery for each SMB."""
    latest = F.max_by(F.struct(*accepted.columns), F.struct(*ARRIVAL_ORDER)).alias(
        "latest"
    )
    return accepted.groupBy("smb_id").agg(latest).select("latest.*")


def upsert_smbs(smbs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Upsert each SMB's latest accepted delivery into ``smbs``, replacing the whole record."""
    latest = get_latest_smbs(accepted).select(SMBS.columns)
    return smbs.join(latest, "smb_id", "left_anti").unionByName(latest)


def with_change_type(smbs: DataFrame, before: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each SMB as 'inserted', 'updated' or 'unchanged'."""
    record = F.struct(*SMBS.columns[1:])
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(record != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    joined = smbs.join(before.select("smb_id", record.alias("old")), "smb_id", "left")
    return joined.select(*SMBS.columns, change_type.alias("change"))
