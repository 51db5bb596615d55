"""Sort order for displaying and exporting the marts and the success trend report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.ordering import order_rows, row_number
from tallyhouse.session import scratch_table

EXCEPTIONS_MART = "mart_reconciliation_exceptions"

# Keys sort ascending, nulls last. The exceptions mart sorts oldest first, with its key as tiebreaker.
SORT_KEYS = {
    "mart_smb_cohort_retention": ("cohort_month", "months_since_enrollment"),
    "mart_virtual_card_lifecycle": ("issue_month", "industry", "card_network"),
    "mart_channel_unit_economics": ("cohort_month", "channel"),
    "report_success_trend": ("issue_month", "card_network"),
    EXCEPTIONS_MART: ("invoice_id",),
}


def sort_for_display(df: DataFrame, dataset: str) -> DataFrame:
    leading_keys = (
        [F.desc_nulls_last("hours_since_capture")] if dataset == EXCEPTIONS_MART else []
    )
    return df.orderBy(*leading_keys, *map(F.asc_nulls_last, SORT_KEYS[dataset]))


def build_export_index(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each exported row's ``position`` in file order, with its sort keys cast to strings."""
    null_string = F.lit(None).cast("string")

    def select_index_columns(dataset: str, df: DataFrame) -> DataFrame:
        keys = [*map(F.col, SORT_KEYS[dataset]), null_string, null_string][:3]
        return df.select(
            F.lit(dataset).alias("dataset"),
            "file",
            "line",
            *[key.cast("string").alias(f"key_{n}") for n, key in enumerate(keys, 1)],
            (
                F.col("business_name") if dataset == EXCEPTIONS_MART else null_string
            ).alias("business_name"),
        )

    index_df = scratch_table(
        union_by_name(select_index_columns(*item) for item in exports.items())
    )
    numbered = order_rows(index_df, ["file", "line"], ["dataset"]).with_running(
        position=row_number()
    )
    return numbered.rows().select("dataset", "position", *index_df.columns[3:])
