"""Build all models and publish them atomically.

Each build has its own folder, named after its input and parameters. A rerun skips completed models
and builds only the rest. A single journal entry then points readers at the folder, so they see
either the previous build or the new one, never a mix.
"""

import logging
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.joins import combine_summaries, union_by_name
from tallyhouse.params import Params
from tallyhouse.session import scratch_table, run_concurrently
from tallyhouse.sources.tables import publish_once, find_duplicate_keys
from tallyhouse.warehouse.models import DIMENSIONS_AND_FACTS, MARTS, MODELS, Warehouse
from tallyhouse.warehouse.releases import publish_release

log = logging.getLogger(__name__)

CONTROL_TOTAL_TYPE = "decimal(28,4)"

# The column summed as each model's control total, for quick reconciliation between builds.
CONTROL_COLUMNS = {
    "dim_date": "day_of_month",
    "dim_smb": "cac_usd",
    "fct_invoices": "total_interchange_fee",
    "fct_payment_lifecycle": "amount",
    "mart_smb_cohort_retention": "smbs_active",
    "mart_virtual_card_lifecycle": "gmv_captured",
    "mart_channel_unit_economics": "total_revenue",
    "mart_reconciliation_exceptions": "invoice_amount",
}

# Fact table columns that affect the row count or control total of any model.
CONTROL_TOTAL_DEPENDENCIES = {
    "fct_invoices": {
        "smb_id",
        "invoice_amount",
        "invoice_sent_at",
        "was_captured",
        "first_captured_at",
        "total_interchange_fee",
        "reconciliation_status",
        "reconciled_at",
    },
    "fct_payment_lifecycle": {
        "virtual_card_id",
        "smb_id",
        "issued_at",
        "reissued_at",
        "amount",
        "final_status",
    },
}


def build(spark: SparkSession, folder: str, params: Params) -> DataFrame:
    """Write every model alongside the raw tables in the build folder and return the manifest."""
    source = Warehouse.at(spark, folder, params)
    star_schema = _write_models(source, DIMENSIONS_AND_FACTS, folder)
    marts = _write_models(
        Warehouse(spark, source.raw, params, **star_schema), MARTS, folder
    )
    return publish_once(
        spark, folder, "manifest", lambda: build_manifest(star_schema | marts)
    )


def publish_if_valid(
    manifest_df: DataFrame, output_dir: str, build_id: str, params: Params
) -> DataFrame:
    """Publish a build unless it has duplicate keys, and add ``published`` to its manifest."""
    invalid_models = [
        row.model for row in manifest_df.filter("repeated_keys > 0").collect()
    ]
    if invalid_models:
        log.warning(
            "build %s is not published; keys repeat in %s",
            build_id,
            ", ".join(invalid_models),
        )
    else:
        publish_release(manifest_df.sparkSession, output_dir, build_id, params)
    return manifest_df.withColumn("published", F.lit(not invalid_models))


def build_manifest(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, control total and number of duplicate keys for each model."""
    return union_by_name(
        combine_summaries(
            _compute_control_totals(df, name),
            find_duplicate_keys(df, *MODELS[name]).agg(
                F.count("*").alias("repeated_keys")
            ),
        ).select(F.lit(name).alias("model"), "*")
        for name, df in models.items()
    )


def control_totals(source: Warehouse) -> DataFrame:
    """Compute the row count and control total of each model without running a full build.

    Each fact table is materialised once with only the required columns, and the marts are derived
    from those.
    """
    pruned_facts = [
        _nullify_other_columns(source.relation(name), columns)
        for name, columns in CONTROL_TOTAL_DEPENDENCIES.items()
    ]
    facts = run_concurrently(
        source.spark, *[partial(scratch_table, fact_df) for fact_df in pruned_facts]
    )
    facts_by_name = dict(zip(CONTROL_TOTAL_DEPENDENCIES, facts))
    source = Warehouse(source.spark, source.raw, source.params, **facts_by_name)
    return union_by_name(
        _compute_control_totals(source.relation(name), name).withColumn(
            "model", F.lit(name)
        )
        for name in MODELS
    )


def _nullify_other_columns(
    df: DataFrame, required_columns: Collection[str]
) -> DataFrame:
    """Set all but the required columns to null, so that Spark neither reads nor shuffles them."""
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in df.dtypes
        if name not in required_columns
    }
    return df.withColumns(null_columns)


def _compute_control_totals(df: DataFrame, model: str) -> DataFrame:
    control_total = total(CONTROL_COLUMNS[model]).cast(CONTROL_TOTAL_TYPE)
    return df.agg(F.count("*").alias("row_count"), control_total.alias("control_total"))


def _write_models(
    source: Warehouse, model_names: Collection[str], folder: str
) -> dict[str, DataFrame]:
    spark = source.spark
    write_tasks = [
        partial(publish_once, spark, folder, name, partial(source.to_store, name))
        for name in model_names
    ]
    return dict(zip(model_names, run_concurrently(spark, *write_tasks)))
