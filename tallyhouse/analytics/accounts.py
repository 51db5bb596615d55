"""Account-level SMB analytics: monthly growth accounting and revenue concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.cards import is_type, value_if_type
from tallyhouse.functions.numbers import coalesce_zero, percent, total_amount, total_fee
from tallyhouse.functions.times import month_of
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import order_rows, row_number, running_sum
from tallyhouse.params import DEFAULT_PARAMS, Params
from tallyhouse.session import checkpoint
from tallyhouse.warehouse.dimensions import reporting_days


def smb_growth_accounting(
    paid_invoices: DataFrame, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Count new, retained, returning and lapsed SMBs per month, with active and lapsed GMV."""
    month = F.col("activity_month")
    smb_window = Window.partitionBy("smb_id").orderBy("activity_month")
    prev_month = F.add_months(month, -1)
    next_month = F.add_months(month, 1)
    status = (
        F.when(F.isnull("last_active"), "new")
        .when(F.col("last_active") == prev_month, "retained")
        .otherwise("returning")
    )
    active_row = F.struct(month, status.alias("standing"))
    lapsed_row = F.struct(
        next_month.alias("activity_month"), F.lit("lapsed").alias("standing")
    )
    lapses_next_month = ~F.col("next_active").eqNullSafe(next_month)
    monthly_statuses = (
        paid_invoices.filter(F.isnotnull("smb_id"))
        .groupBy("smb_id", month_of("invoice_sent_at").alias("activity_month"))
        .agg(F.sum("invoice_amount").alias("gmv"))
        .withColumns(
            {
                "last_active": F.lag(month).over(smb_window),
                "next_active": F.lead(month).over(smb_window),
            }
        )
        .select(
            "gmv", F.inline(F.array(active_row, F.when(lapses_next_month, lapsed_row)))
        )
    )
    month_spine = reporting_days(paid_invoices.sparkSession, params).select(
        month_of("date_key").alias("activity_month")
    )
    is_lapsed = F.col("standing") == "lapsed"
    return (
        union_by_name([monthly_statuses, month_spine])
        .filter(month.between(params.calendar_start.replace(day=1), params.as_of))
        .groupBy(month)
        .agg(
            F.count_if(~is_lapsed).alias("active_smbs"),
            *[
                F.count_if(F.col("standing") == name).alias(f"{name}_smbs")
                for name in ("new", "retained", "returning", "lapsed")
            ],
            total_amount(F.when(~is_lapsed, F.col("gmv"))).alias("gmv"),
            total_amount(F.when(is_lapsed, F.col("gmv"))).alias("lapsed_gmv"),
        )
    )


def smb_scorecard(smbs: DataFrame, invoices: DataFrame, events: DataFrame) -> DataFrame:
    """Return each SMB's volume, revenue, chargebacks, revenue rank and cumulative revenue share."""
    invoice_outcomes = (
        events.filter(is_type("captured", "chargeback"))
        .groupBy("invoice_id")
        .agg(
            F.max(value_if_type("captured", "event_ts")).alias("captured_at"),
            F.sum(value_if_type("captured", "interchange_fee")).alias("fees"),
            F.bool_or(is_type("chargeback")).alias("charged_back"),
        )
    )
    metrics = {
        "invoices": F.count("*"),
        "payers": F.count_distinct("payer_id"),
        "captured_invoices": F.count("captured_at"),
        "chargebacked_invoices": F.count_if("charged_back"),
        "gmv": total_amount(
            F.when(F.isnotnull("captured_at"), F.col("invoice_amount"))
        ),
        "revenue": total_fee("fees"),
    }
    smb_metrics = (
        invoices.join(invoice_outcomes, "invoice_id", "left")
        .groupBy("smb_id")
        .agg(
            *[metric.alias(name) for name, metric in metrics.items()],
            F.max("captured_at").alias("last_captured_at"),
        )
    )
    scorecard = checkpoint(
        smbs.join(smb_metrics, "smb_id", "left").select(
            "smb_id",
            *[coalesce_zero(name).alias(name) for name in metrics],
            "last_captured_at",
        )
    )
    cumulative_pct = percent(
        F.col("revenue_so_far"), scorecard.agg(F.sum("revenue")).scalar()
    )
    return (
        order_rows(
            scorecard.withColumn("highest_first", -F.col("revenue")),
            ["highest_first", "smb_id"],
        )
        .with_running(
            revenue_rank=row_number(), revenue_so_far=running_sum(F.col("revenue"))
        )
        .rows()
        .select(
            *scorecard.columns,
            "revenue_rank",
            cumulative_pct.alias("cumulative_revenue_pct"),
        )
    )
