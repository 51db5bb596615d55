"""Daily refresh pipeline: ingest new deliveries and publish a build.

The stored raw tables are loaded incrementally and never repaired in place. Each snapshot is
repaired from scratch in its own build directory. As a result, no fee is rescaled twice, a
late-arriving issuance replaces its synthetic one, and a reactivated SMB has its inferred churn
date cleared.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.ingest.ledger import DeliveryLedger
from tallyhouse.ingest.loading import load
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.sieve import prefilter_by_keys
from tallyhouse.params import Params
from tallyhouse.plans.build import build, publish_if_valid
from tallyhouse.plans.comparison import without_common_rows
from tallyhouse.plans.repair_cycle import (
    write_repaired_tables,
    repaired_build_id,
    stored_checks,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.files import content_digest, compute_fingerprint
from tallyhouse.sources.schemas import (
    ACQUISITIONS,
    EVENTS,
    INVOICES,
    RATES,
    RECONCILIATIONS,
    SMBS,
    TableSpec,
)
from tallyhouse.sources.tables import publish_once
from tallyhouse.warehouse.card_fact import CARD_GRAIN
from tallyhouse.warehouse.invoice_fact import INVOICE_GRAIN
from tallyhouse.warehouse.models import MODELS, Warehouse
from tallyhouse.warehouse.releases import (
    get_build_dir,
    get_latest_release,
    read_stored_models,
)


def refresh(ledger: DeliveryLedger, params: Params) -> DataFrame:
    """Load new deliveries, publish the rebuilt models and compare them with the baseline build."""
    spark = ledger.spark
    output_dir = ledger.output_dir
    notes = ledger.output(EVENTS.name).notes | ledger.output(SMBS.name).notes
    if notes.keys() & {"fees_repaired", "issuances_added", "churn_backfilled"}:
        raise ValueError(
            f"the raw tables in {output_dir} were repaired in place; use a new output"
        )
    baseline_id = f"start-{compute_fingerprint(spark, ledger.input_dir, (), params)}"

    def build_baseline() -> DataFrame:
        manifest = _ensure_repaired_build(
            spark, ledger.input_dir, get_build_dir(output_dir, baseline_id), params
        )
        if get_latest_release(spark, output_dir) is None:
            publish_if_valid(manifest, output_dir, baseline_id, params)
        return manifest

    def load_and_build() -> tuple[str, DataFrame]:
        copy_tasks = [
            partial(_copy_if_changed, ledger, table) for table in (ACQUISITIONS, RATES)
        ]
        run_concurrently(
            spark, partial(load, ledger, EVENTS, RECONCILIATIONS), *copy_tasks
        )
        new_id = repaired_build_id(spark, output_dir, params)
        return new_id, _ensure_repaired_build(
            spark, output_dir, get_build_dir(output_dir, new_id), params
        )

    before, (build_id, after) = run_concurrently(spark, build_baseline, load_and_build)
    after = publish_if_valid(after, output_dir, build_id, params)
    build_dirs = get_build_dir(output_dir, baseline_id), get_build_dir(
        output_dir, build_id
    )
    changes = publish_once(
        spark, build_dirs[1], "changes", partial(_diff_builds, ledger, *build_dirs)
    )
    return (
        before.selectExpr(
            "model", "row_count AS rows_before", "control_total AS total_before"
        )
        .join(after, "model")
        .join(changes, "model")
        .selectExpr(
            "model",
            "rows_before",
            "row_count AS rows_after",
            "rows_added",
            "rows_removed",
            "total_before",
            "control_total AS total_after",
            "published",
        )
    )


def _copy_if_changed(ledger: DeliveryLedger, table: TableSpec) -> None:
    """Overwrite a small, non-incremental table from the input if its content digest changed."""
    target = ledger.output(table.name)
    digest = content_digest(ledger.raw[table])
    if target.notes.get("content") != digest:
        target.replace(ledger.raw[table], content=digest)


def _ensure_repaired_build(
    spark: SparkSession, input_dir: str, build_dir: str, params: Params
) -> DataFrame:
    """Check, repair, recheck and build, unless already completed. Return the build manifest."""

    def repair_and_build() -> DataFrame:
        repaired = write_repaired_tables(spark, input_dir, build_dir, params)
        run_checks = partial(stored_checks, repaired, f"{build_dir}/after")
        return run_concurrently(
            spark, partial(build, spark, build_dir, params), run_checks
        )[0]

    def run() -> DataFrame:
        run_checks = partial(
            stored_checks, Warehouse.at(spark, input_dir, params), f"{build_dir}/before"
        )
        return run_concurrently(spark, repair_and_build, run_checks)[0]

    return publish_once(spark, build_dir, "finished", run)


def _diff_builds(ledger: DeliveryLedger, before_dir: str, after_dir: str) -> DataFrame:
    """Count the rows added and removed per model, as a multiset difference of the two builds."""
    spark = ledger.spark
    before = read_stored_models(spark, before_dir)
    after = read_stored_models(spark, after_dir)
    affected_keys = _affected_keys(ledger)
    filter_tasks = [
        partial(without_common_rows, before[name], after[name], keys, MODELS[name])
        for name, keys in affected_keys.items()
    ]
    for name, versions in zip(affected_keys, run_concurrently(spark, *filter_tasks)):
        before[name], after[name] = versions
    delta = F.col("surplus")
    return union_by_name(
        union_by_name(
            [
                before[name].withColumn("sign", F.lit(-1)),
                df.withColumn("sign", F.lit(1)),
            ]
        )
        .groupBy(*df.columns)
        .agg(F.sum("sign").alias("surplus"))
        .agg(
            F.lit(name).alias("model"),
            total(F.when(delta > 0, delta)).alias("rows_added"),
            total(F.when(delta < 0, -delta)).alias("rows_removed"),
        )
        for name, df in after.items()
    )


def _affected_keys(ledger: DeliveryLedger) -> dict[str, DataFrame]:
    """Return, for each fact table, rows holding the keys that deliveries may have changed.

    An event affects every card on its invoice, because it may be a reissue, and every invoice on
    its card, because it may replace the card's synthetic issuance.
    """
    events = ledger.raw[EVENTS]
    new_events = ledger.loaded(EVENTS)
    other_loads = map(ledger.loaded, (INVOICES, RECONCILIATIONS))
    return {
        "fct_invoices": union_by_name(
            [
                new_events,
                prefilter_by_keys(events, new_events, CARD_GRAIN),
                *other_loads,
            ]
        ),
        "fct_payment_lifecycle": union_by_name(
            [new_events, prefilter_by_keys(events, new_events, INVOICE_GRAIN)]
        ),
    }
