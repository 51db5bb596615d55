"""Single-pass column profiling, using sketches whose size is independent of the row count."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import distinct_sketch, percent, total
from tallyhouse.operators.grouping import aggregate_partial_sketches
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import checkpoint
from tallyhouse.sources.files import RawTables
from tallyhouse.sources.schemas import RAW_TABLES, TEXT, Field, TableSpec

PROFILE_KEYS = ("table_name", "column_name")

# Tracking this many values bounds the frequency error at 0.2% of the row count. Emitting only the
# most frequent values adds at most another 0.4%.
MAX_TRACKED_VALUES = 1_500
MAX_EMITTED_VALUES = 250

# Minimum percentage of non-null rows for a value to be reported as dominant.
DOMINANT_THRESHOLD_PCT = 4


def profile_tables(
    raw: RawTables, tables: Iterable[TableSpec] = RAW_TABLES
) -> DataFrame:
    """Profile each column: exact row and null counts, approximate cardinality, any dominant string."""
    sketches = checkpoint(
        union_by_name(_sketch_table(raw[table], table) for table in tables)
    )
    most_frequent = (
        sketches.select(*PROFILE_KEYS, F.inline("frequent"))
        .filter(F.isnotnull("item"))
        .groupBy(*PROFILE_KEYS, "item")
        .agg(F.sum("count").alias("count"))
        .groupBy(*PROFILE_KEYS)
        .agg(F.max(F.struct("count", "item")).alias("top"))
    )
    counts = sketches.groupBy(*PROFILE_KEYS).agg(
        total("rows").alias("row_count"),
        total("nulls").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct")).alias("distinct_values"),
    )
    share_pct = percent(F.col("top.count"), F.col("row_count") - F.col("null_count"))
    return counts.join(most_frequent, list(PROFILE_KEYS), "left").select(
        *counts.columns,
        F.when(share_pct >= DOMINANT_THRESHOLD_PCT, F.col("top.item")).alias(
            "dominant_value"
        ),
        F.when(share_pct >= DOMINANT_THRESHOLD_PCT, share_pct).alias(
            "dominant_share_pct"
        ),
    )


def _sketch_table(df: DataFrame, table: TableSpec) -> DataFrame:
    """Build partial sketches per column, plus a placeholder row each so empty tables still appear."""
    partials = aggregate_partial_sketches(
        df, F.array(*map(_sketch_column, table.fields)).alias("columns")
    )
    single_row = df.sparkSession.range(1, numPartitions=1)
    placeholders = single_row.select(
        F.explode(F.lit(table.columns)).alias("column_name")
    )
    sketches = union_by_name([partials.select(F.inline("columns")), placeholders])
    return sketches.withColumn("table_name", F.lit(table.name))


def _sketch_column(field: Field) -> Column:
    top_k_sql = (
        f"approx_top_k({field.name}, {MAX_EMITTED_VALUES}, {MAX_TRACKED_VALUES})"
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("rows"),
        F.count_if(F.isnull(field.name)).alias("nulls"),
        distinct_sketch(field.name).alias("distinct"),
        F.expr(top_k_sql if field.type == TEXT else "NULL").alias("frequent"),
    )
