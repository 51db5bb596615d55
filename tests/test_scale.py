"""Query plan tests that simulate large tables with broadcast joins disabled and a skewed key."""

import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from tallyhouse.operators import percentiles
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.build import control_totals, build_manifest
from tallyhouse.quality.jobs import worst_fee_ratios
from tallyhouse.reports.jobs import exception_worklist, point_in_time_retention
from tallyhouse.warehouse.models import MODELS, Warehouse
from tests.support.plans import stored_plans
from tests.support.results import physical_plan, shown


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def test_lookup_uses_skew_join_even_after_aggregation(large):
    skewed_key = F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key")
    df = large.range(0, 60_000, numPartitions=12).select(
        skewed_key, F.xxhash64("id").alias("payload")
    )
    counts_df = df.groupBy("key").count()

    def uses_skew_join(joined_df):
        assert joined_df.toArrow().num_rows == 60_000
        return "skew=true" in physical_plan(joined_df)

    assert uses_skew_join(lookup(df, counts_df, "key"))
    assert not uses_skew_join(df.join(counts_df, "key", "left"))


@pytest.mark.parametrize(
    "model", ["dim_smb", "fct_invoices", "mart_virtual_card_lifecycle"]
)
def test_models_do_not_force_broadcast_or_single_partition(large, sample_dir, model):
    plan = physical_plan(Warehouse.at(large, sample_dir).relation(model))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


def test_unused_lookup_join_is_eliminated(large, sample_dir):
    mart_df = Warehouse.at(large, sample_dir).mart_virtual_card_lifecycle
    scan_count = physical_plan(mart_df.select("industry", "total_vcs")).count(
        "raw_payment_events.parquet"
    )
    assert scan_count == 1


def test_report_scans_prune_unused_columns(large, sample_dir):
    plan = physical_plan(point_in_time_retention(large, sample_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {re.sub(r":\w+", "", schema) for schema in read_schemas} == {
        "enrolled_at,activated_at",
        "smb_id,enrolled_at,activated_at",
        "invoice_id,smb_id,invoice_sent_at",
        "invoice_id,event_type",
    }


def test_worst_fee_ratios_pushes_down_filter_and_avoids_full_sort(large, sample_dir):
    plan = physical_plan(worst_fee_ratios(large, sample_dir))
    assert "EqualTo(event_type,captured)" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_worklist_applies_limit_before_shuffle(large, sample_dir):
    plan = physical_plan(exception_worklist(large, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_exact_percentiles_rank_clustered_values_in_bounded_partitions(
    spark, monkeypatch
):
    def spy_with_ranks(counts, keys, *columns):
        sizes_df = counts.groupBy(*keys).agg(F.count("*").alias("size"))
        max_sizes.append(sizes_df.agg(F.max("size")).first()[0])
        return original_with_ranks(counts, keys, *columns)

    max_sizes = []
    original_with_ranks = percentiles.with_ranks
    day_micros = 86_400_000_000
    monkeypatch.setattr(percentiles, "with_ranks", spy_with_ranks)
    counts_df = spark.range(day_micros, day_micros + 10**6).selectExpr(
        "id", "1 + id % 3 AS count"
    )
    quantiles = {"p50": Decimal("0.5"), "p99": Decimal("0.99")}
    actual = percentiles.exact_percentiles(
        counts_df, [], "id", "count", quantiles
    ).first()

    values = np.arange(day_micros, day_micros + 10**6)
    expected = np.percentile(np.repeat(values - day_micros, 1 + values % 3), [50, 99])
    assert [float(value - day_micros) for value in actual] == pytest.approx(
        expected, abs=1e-6
    )
    assert max(max_sizes) <= 10**5


def test_control_totals_match_manifest_and_prune_unused_columns(spark, odd_dir):
    warehouse = Warehouse.at(spark, odd_dir)
    with stored_plans(spark) as plans:
        totals_df = control_totals(warehouse)
    read_schemas = "".join(re.findall(r"ReadSchema: struct<(.*)>", "".join(plans)))
    assert "invoice_amount" in read_schemas
    assert not re.search(
        "payer_id|due_date|source_system|payment_amount_received", read_schemas
    )

    manifest_df = build_manifest({name: warehouse.relation(name) for name in MODELS})
    assert shown(totals_df) == shown(manifest_df, *totals_df.columns)
