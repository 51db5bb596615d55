"""Repair cycle: run data quality checks, repair, rebuild and rerun the checks.

Each step persists its result in the cycle's build directory and is skipped if that result exists.
An interrupted cycle therefore resumes where it stopped, and no repair is applied twice.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import Params
from tallyhouse.plans.build import (
    CONTROL_TOTAL_TYPE,
    build,
    control_totals,
    publish_if_valid,
)
from tallyhouse.quality import stored_repairs
from tallyhouse.quality.checks import run_suite
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import compute_fingerprint, link_raw_tables
from tallyhouse.sources.schemas import RAW_TABLES, SMBS
from tallyhouse.sources.tables import publish, publish_once
from tallyhouse.warehouse.models import Warehouse
from tallyhouse.warehouse.releases import get_build_dir


def run_repair_cycle(
    spark: SparkSession, input_dir: str, output_dir: str, params: Params
) -> DataFrame:
    """Publish a build from the repaired tables and report each metric before and after repair.

    Checks that still fail after repair are reported but do not block the build.
    """
    build_id = repaired_build_id(spark, input_dir, params)
    folder = get_build_dir(output_dir, build_id)
    source = Warehouse.at(spark, input_dir, params)

    def compute_totals_before() -> DataFrame:
        return publish_once(
            spark, folder, "before/totals", partial(control_totals, source)
        )

    def rebuild() -> DataFrame:
        return publish_if_valid(
            build(spark, folder, params), output_dir, build_id, params
        )

    def measure_before_repair() -> DataFrame:
        return _collect_quality_metrics(
            source, f"{folder}/before", compute_totals_before
        )

    def repair_and_measure() -> DataFrame:
        return _collect_quality_metrics(
            write_repaired_tables(spark, input_dir, folder, params),
            f"{folder}/after",
            rebuild,
        )

    before, after = run_concurrently(spark, measure_before_repair, repair_and_measure)
    report = (
        before.alias("old")
        .join(after.alias("new"), ["table_name", "measure"])
        .select(
            "table_name",
            "measure",
            F.col("old.value").alias("value_before"),
            F.col("new.value").alias("value_after"),
            F.col("old.passed").alias("passed_before"),
            F.col("new.passed").alias("passed_after"),
        )
    )
    return publish(report, output_dir, "repair_report")


def repaired_build_id(spark: SparkSession, input_dir: str, params: Params) -> str:
    return f"{compute_fingerprint(spark, input_dir, RAW_TABLES, params)}-repaired"


def write_repaired_tables(
    spark: SparkSession, input_dir: str, folder: str, params: Params
) -> Warehouse:
    """Write the raw tables to ``folder`` with all three repairs applied.

    The churn backfill can run concurrently with the event repairs because it reads only capture
    timestamps, which no repair changes.
    """

    def repair_events() -> None:
        stored_repairs.repair_fee_scale(spark, folder, params)
        stored_repairs.repair_orphan_cards(spark, folder, params)

    link_raw_tables(spark, input_dir, folder)
    backfill = partial(stored_repairs.backfill_churn, spark, folder, params)
    run_concurrently(spark, backfill, repair_events)
    return Warehouse.at(spark, folder, params)


def stored_checks(source: Warehouse, folder: str) -> DataFrame:
    run_checks = partial(run_suite, source.raw, source.params)
    return publish_once(source.spark, folder, "checks", run_checks)


def _collect_quality_metrics(
    source: Warehouse, folder: str, compute_totals: Callable[[], DataFrame]
) -> DataFrame:
    """Return check results, model totals and the churned SMB count in long format.

    The output columns are ``table_name, measure, value, passed``.
    """
    run_checks = partial(stored_checks, source, folder)
    checks, totals = run_concurrently(source.spark, run_checks, compute_totals)
    churn_count = source.raw[SMBS].agg(
        F.lit(SMBS.name).alias("table_name"),
        F.lit("churned").alias("measure"),
        F.count("churned_at").alias("value"),
    )
    table_name = F.col("model").alias("table_name")
    return union_by_name(
        [
            checks.withColumnsRenamed({"check_name": "measure", "observed": "value"}),
            totals.unpivot(
                table_name, ["row_count", "control_total"], "measure", "value"
            ),
            churn_count,
        ]
    ).withColumn("value", F.col("value").cast(CONTROL_TOTAL_TYPE))
