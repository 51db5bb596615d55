"""SCD Type 2 history of SMB attributes, so that past reports can be reproduced."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import month_of
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.operators.joins import filter_by_keys, union_by_name
from tallyhouse.operators.ordering import order_rows, previous_row, running_sum
from tallyhouse.session import checkpoint, run_concurrently
from tallyhouse.sources.schemas import SMBS
from tallyhouse.sources.tables import StoredTable, assign_partition
from tallyhouse.warehouse.staging import stg_smbs

TRACKED_COLUMNS = ("industry", "state_code", "size_tier", "smb_status")
VERSION_KEY = ("smb_id", "version")


def build_initial_versions(smbs: DataFrame) -> DataFrame:
    """Return each raw SMB as version 1, with null ``valid_from`` and ``valid_to``."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    version_columns = {
        "version": F.lit(1),
        "valid_from": null_timestamp,
        "valid_to": null_timestamp,
    }
    return _to_scd2_rows(stg_smbs(smbs).withColumns(version_columns))


def build_smb_versions(smbs: DataFrame, accepted: DataFrame) -> DataFrame:
    """Build all SMB versions from the raw rows followed by the accepted deliveries.

    A record starts a new version if a tracked column differs from the previous record. Deliveries
    with the same ``received_at`` are deduplicated, keeping the highest ``delivery_id``.
    """
    records = checkpoint(
        stg_smbs(union_by_name([smbs, accepted]))
        .groupBy("smb_id", F.col("received_at").alias("valid_from"))
        .agg(
            F.max_by(F.struct(*TRACKED_COLUMNS), F.struct("delivery_id")).alias(
                "tracked"
            )
        )
    )
    is_new_version = ~F.col("tracked").eqNullSafe(F.col("before.tracked"))
    versions = checkpoint(
        order_rows(records, ["valid_from"], keys=["smb_id"])
        .with_running(before=previous_row("tracked"))
        .with_running(version=running_sum(is_new_version.cast("int")))
        .rows()
        .filter(is_new_version)
        .select("smb_id", F.col("version").cast("int"), "tracked.*", "valid_from")
    )
    end_times = versions.selectExpr(
        "smb_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return _to_scd2_rows(versions.join(end_times, list(VERSION_KEY), "left"))


def update_smb_history(ledger: DeliveryLedger, history: StoredTable) -> None:
    """Expire superseded versions and insert new ones for every SMB with new deliveries."""
    smbs = ledger.raw[SMBS]
    month = month_of("valid_from")
    run_concurrently(
        ledger.spark,
        partial(ledger.take_in, SMBS),
        partial(
            history.start_with,
            lambda: assign_partition(build_initial_versions(smbs), month),
        ),
    )
    last_offsets = history.notes.get("ledger")
    if last_offsets == ledger.position():
        return

    def filter_affected(df: DataFrame) -> DataFrame:
        return filter_by_keys(df, ledger.news(SMBS, last_offsets), "smb_id")

    versions = build_smb_versions(
        filter_affected(smbs), filter_affected(ledger.loaded(SMBS))
    )
    history.exchange(
        filter_affected(history.read()),
        versions,
        VERSION_KEY,
        month,
        ledger=ledger.position(),
    )


def _to_scd2_rows(versions: DataFrame) -> DataFrame:
    is_current = F.isnull("valid_to").alias("is_current")
    return versions.select(
        *VERSION_KEY, *TRACKED_COLUMNS, "valid_from", "valid_to", is_current
    )
