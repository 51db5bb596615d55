"""Jobs that produce the dashboard datasets. The four chart datasets are also persisted.

Given a build's output directory, the jobs read its published models, which is far cheaper than
deriving them from raw tables. If the parameters differ from the build's, the marts are recomputed
from its fact tables. Only ``ltv_cac_by_channel`` always needs the raw events.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import union_by_name
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.reports import channels, exceptions, overview, retention
from tallyhouse.sources.schemas import EVENTS
from tallyhouse.sources.tables import publish
from tallyhouse.warehouse import retention_mart
from tallyhouse.warehouse.channel_mart import mart_channel_unit_economics
from tallyhouse.warehouse.models import Warehouse
from tallyhouse.warehouse.reading_order import sort_for_display
from tallyhouse.warehouse.releases import load_reporting_warehouse


def report_retention_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the cohort-by-month matrix for the retention heat map."""
    mart = load_reporting_warehouse(spark, input_dir, params).mart_smb_cohort_retention
    matrix = retention.retention_matrix(mart, params)
    return publish(matrix, output_dir, "report_retention_matrix").orderBy(
        "cohort_month"
    )


def report_success_trend(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish the monthly first-time success rate per network, with monthly card volume."""
    card_totals = load_reporting_warehouse(spark, input_dir, params).card_totals
    trend = overview.with_monthly_card_volume(
        overview.success_trend(card_totals, params)
    )
    table_name = "report_success_trend"
    return sort_for_display(publish(trend, output_dir, table_name), table_name)


def report_channel_efficiency(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish blended and wasted acquisition cost per channel."""
    mart = load_reporting_warehouse(
        spark, input_dir, params
    ).mart_channel_unit_economics
    return publish(
        channels.channel_efficiency(mart), output_dir, "report_channel_efficiency"
    )


def report_exception_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Publish reconciliation exceptions by severity and SMB size."""
    mart = load_reporting_warehouse(
        spark, input_dir, params
    ).mart_reconciliation_exceptions
    return publish(
        exceptions.exception_matrix(mart), output_dir, "report_exception_matrix"
    )


def headline_kpis(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the dashboard's headline KPIs as a single row."""
    warehouse = load_reporting_warehouse(spark, input_dir, params)
    invoices = warehouse.settled_invoices
    return overview.headline_kpis(
        warehouse.stg_smbs, warehouse.card_totals, invoices, params
    )


def ltv_cac_by_channel(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Rank channels by LTV/CAC ratio, before and after the fee repair."""
    warehouse = Warehouse.at(spark, input_dir, params)
    revenues = channels.revenue_before_and_after_repair(
        warehouse.stg_invoices, warehouse.raw[EVENTS], params
    )
    marts = [
        mart_channel_unit_economics(warehouse.dim_smb, revenue, params)
        for revenue in revenues
    ]
    return channels.ltv_cac_by_channel(*marts)


def three_month_retention_trend(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each cohort's three-month retention and the change from the previous cohort."""
    mart = load_reporting_warehouse(spark, input_dir, params).mart_smb_cohort_retention
    return retention.retention_at_offset(mart, params.retention_trend_month).orderBy(
        "cohort_month"
    )


def point_in_time_retention(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute strict cohort retention, counting an SMB only in months in which it transacted."""
    return _compute_point_in_time_retention(
        load_reporting_warehouse(spark, input_dir, params)
    )


def check_retention_start(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Flag cohorts whose retention rises from month 0 to month 1, under each definition."""
    warehouse = load_reporting_warehouse(spark, input_dir, params)
    curves = {
        "span": warehouse.mart_smb_cohort_retention,
        "point_in_time": _compute_point_in_time_retention(warehouse),
    }
    return union_by_name(
        retention.check_retention_start(curve, name) for name, curve in curves.items()
    )


def exception_counts(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count exceptions by type and SMB size, including those excluded from the matrix."""
    mart = load_reporting_warehouse(
        spark, input_dir, params
    ).mart_reconciliation_exceptions
    return exceptions.exception_counts(mart)


def exception_risk_by_tier(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return dollar-weighted reconciliation risk by exception type and SMB size."""
    mart = load_reporting_warehouse(
        spark, input_dir, params
    ).mart_reconciliation_exceptions
    return exceptions.exception_risk_by_tier(mart)


def exception_worklist(
    spark: SparkSession, input_dir: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the top 100 exceptions by amount at risk in each SMB size tier."""
    mart = load_reporting_warehouse(
        spark, input_dir, params
    ).mart_reconciliation_exceptions
    return exceptions.exception_worklist(mart)


def slow_threshold_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the exception queue size for each candidate slow-reconciliation threshold."""
    warehouse = load_reporting_warehouse(spark, input_dir)
    return exceptions.slow_threshold_counts(
        warehouse.booked_invoices, warehouse.stg_smbs
    )


def _compute_point_in_time_retention(warehouse: Warehouse) -> DataFrame:
    return retention_mart.point_in_time_retention(
        warehouse.stg_smbs, warehouse.paid_invoices, warehouse.params
    )
