"""Run jobs sequentially against one stored warehouse and summarize its state after each.

When a job finishes, the raw tables are snapshotted in the step's directory. A restart skips jobs
that already have a snapshot, and the step summaries can be computed concurrently.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.cards import value_if_type
from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import combine_summaries, union_by_name
from tallyhouse.params import Params
from tallyhouse.plans.comparison import without_common_rows
from tallyhouse.plans.repair_cycle import stored_checks
from tallyhouse.quality.stored_repairs import read_repaired_keys
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import link_raw_tables, read_raw, resolve_table_paths
from tallyhouse.sources.journal import CommitLog
from tallyhouse.sources.schemas import EVENTS, RAW_TABLES, SMBS
from tallyhouse.sources.tables import publish_once
from tallyhouse.warehouse.models import Warehouse


def run_steps(
    spark: SparkSession,
    jobs: Mapping[str, Callable[[], object]],
    warehouse_dir: str,
    steps_dir: str,
    params: Params,
) -> DataFrame:
    """Run the jobs and return one row per ``step`` and ``job`` with its changes and check results."""
    summary_tasks, previous = [], None
    for step, (name, job) in enumerate(jobs.items(), 1):
        folder = f"{steps_dir}/{step}-{name}"
        if (commit_log := CommitLog(spark, f"{folder}/done")).latest is None:
            job()
            link_raw_tables(spark, warehouse_dir, folder)
            commit_log.add({"job": name})
        summarize = partial(_summarize_step, spark, folder, previous, params)
        summary_tasks.append(
            partial(publish_once, spark, folder, "description", summarize)
        )
        previous = folder
    return union_by_name(
        summary.select(F.lit(step).alias("step"), F.lit(name).alias("job"), "*")
        for step, (name, summary) in enumerate(
            zip(jobs, run_concurrently(spark, *summary_tasks)), 1
        )
    )


def with_mart_totals(
    steps: DataFrame, models: Mapping[str, DataFrame], job: str
) -> DataFrame:
    """Add the marts' card count and total revenue to the row of the job that built them."""
    card_count = models["mart_virtual_card_lifecycle"].agg(total("total_vcs"))
    revenue_sum = total("total_revenue").cast("decimal(28,2)")
    revenue = models["mart_channel_unit_economics"].agg(revenue_sum)
    totals = {"mart_cards": card_count, "mart_revenue": revenue}
    is_build_job = F.col("job") == job
    return steps.withColumns(
        {name: F.when(is_build_job, df.scalar()) for name, df in totals.items()}
    )


def _summarize_step(
    spark: SparkSession, folder: str, previous: str | None, params: Params
) -> DataFrame:
    source = Warehouse.at(spark, folder, params)
    check_by_column = {"bad_fees": "fee_ratio", "orphan_cards": "card_issuance"}
    check_summary = stored_checks(source, folder).agg(
        *[
            F.max(F.when(F.col("check_name") == check, F.col("observed"))).alias(name)
            for name, check in check_by_column.items()
        ],
        F.count_if(~F.col("passed")).alias("failed_checks"),
    )
    fees = total(value_if_type("captured", "interchange_fee")).cast("decimal(28,4)")
    event_totals = source.raw[EVENTS].agg(
        F.count("*").alias("events"), fees.alias("captured_fees")
    )
    churn_count = source.raw[SMBS].agg(F.count("churned_at").alias("churned_smbs"))
    rows_changed = (
        F.lit(_count_changed_rows(spark, folder, previous))
        .cast("long")
        .alias("rows_changed")
    )
    return combine_summaries(event_totals, churn_count, check_summary).select(
        rows_changed, "events", "churned_smbs", *check_summary.columns, "captured_fees"
    )


def _count_changed_rows(spark: SparkSession, folder: str, previous: str | None) -> int:
    """Count inserted or updated rows. Tables whose files are unchanged are not scanned."""
    changed_count = 0
    for table in RAW_TABLES:
        current_df = read_raw(spark, folder, table)
        if previous is None:
            changed_count += current_df.count()
            continue
        old_paths, new_paths = (
            set(resolve_table_paths(spark, step_dir, table.name))
            for step_dir in (previous, folder)
        )
        if old_paths < new_paths:
            changed_count += (
                current_df.count() - read_raw(spark, previous, table).count()
            )
        elif old_paths != new_paths:
            previous_df = read_raw(spark, previous, table)
            repaired_keys = read_repaired_keys(spark, folder, table)
            previous_df, current_df = without_common_rows(
                previous_df, current_df, repaired_keys, [table.key]
            )
            changed_count += current_df.exceptAll(previous_df).count()
    return changed_count
