"""Read-only constraint checks on stored tables and, as a dry run, on deliveries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.ingest.validation import build_violation_checks
from tallyhouse.operators.joins import flag_listed, flag_key_exists, union_by_name
from tallyhouse.sources.files import RawTables
from tallyhouse.sources.schemas import DELIVERED_TABLES, RAW_TABLES, TableSpec

# (column name, rule name, condition that is true when a row violates the rule)
ConstraintCheck = tuple[str, str, Column]


def constraint_violations(
    inbound: Mapping[TableSpec, DataFrame], raw: RawTables
) -> DataFrame:
    """Return every rule that each delivery violates, not just the first.

    Unlike a load, this does not deduplicate by primary key. All deliveries that share a key are
    listed, and a parent counts as present if any delivery has its key, valid or not.
    """
    return union_by_name(
        _find_delivery_violations(table, inbound, raw) for table in DELIVERED_TABLES
    )


def _find_delivery_violations(
    table: TableSpec, inbound: Mapping[TableSpec, DataFrame], raw: RawTables
) -> DataFrame:
    key = table.key
    deliveries = inbound[table].distinct()
    delivered_keys = (
        inbound[table]
        .groupBy(key)
        .agg((F.min("delivery_id") < F.max("delivery_id")).alias("contested"))
    )
    existing_keys = raw[table].join(delivered_keys, key, "left_semi").select(key)
    duplicate_keys = existing_keys.union(
        delivered_keys.filter("contested").select(key)
    ).distinct()
    deliveries = flag_listed(deliveries, duplicate_keys, key, "clashes")

    checks = [(key, "primary_key", F.col("clashes"))]
    for field in table.fields:
        checks += [
            (field.name, rule, is_violated)
            for rule, is_violated in build_violation_checks(field).items()
        ]
    if parent := table.parent:
        parent_keys = (
            raw[parent].select(parent.key).union(inbound[parent].select(parent.key))
        )
        deliveries = flag_key_exists(
            deliveries, parent_keys, parent.key, "has_parent", wanted=inbound[table]
        )
        checks.append(
            (parent.key, "foreign_key", F.isnotnull(parent.key) & ~F.col("has_parent"))
        )
    return deliveries.select(
        F.lit(table.inbound_name).alias("table_name"),
        "delivery_id",
        _explode_violations(checks),
    ).filter(F.isnotnull("rule"))


def broken_constraints(raw: RawTables) -> DataFrame:
    """Return rows checked, violation count and lowest violating key for each raw table constraint."""
    return union_by_name(
        summary
        for table in RAW_TABLES
        for summary in _count_table_violations(table, raw)
    )


def _count_table_violations(table: TableSpec, raw: RawTables) -> Iterable[DataFrame]:
    """Yield violation counts. Primary and foreign keys are pre-aggregated so a hot key is one row."""

    def count_rows_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("rows")))

    def summarize_checks(counts: DataFrame, *checks: ConstraintCheck) -> DataFrame:
        check_results = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(rule).alias("rule"),
                count_rows_where(F.isnotnull(column) | (rule == "not_null")).alias(
                    "rows_checked"
                ),
                count_rows_where(is_violated).alias("violations"),
                F.min(F.when(is_violated, F.col("first_key"))).alias("first_offender"),
            )
            for column, rule, is_violated in checks
        ]
        summary = counts.agg(F.array(*check_results).alias("findings"))
        return summary.select(
            F.lit(table.name).alias("table_name"), F.inline("findings")
        )

    df = raw[table]
    fields = table.fields
    key = table.key
    yield summarize_checks(
        df.withColumns({"rows": F.lit(1), "first_key": F.col(key)}),
        *[(f.name, "not_null", F.isnull(f.name)) for f in fields if f.required],
        *[
            (f.name, "too_long", F.length(f.name) > f.max_length)
            for f in fields
            if f.max_length
        ],
    )
    key_counts = df.dropna(subset=key).groupBy(key).agg(F.count("*").alias("rows"))
    yield summarize_checks(
        key_counts.withColumn("first_key", F.col(key)),
        (key, "primary_key", F.col("rows") > 1),
    )
    if parent := table.parent:
        foreign_key_counts = (
            df.dropna(subset=parent.key)
            .groupBy(parent.key)
            .agg(F.count("*").alias("rows"), F.min(key).alias("first_key"))
        )
        flagged = flag_listed(
            foreign_key_counts,
            raw[parent].select(parent.key).distinct(),
            parent.key,
            "found",
        )
        yield summarize_checks(flagged, (parent.key, "foreign_key", ~F.col("found")))


def _explode_violations(checks: Iterable[ConstraintCheck]) -> Column:
    """Explode checks into ``column_name`` and ``rule``; both are null for a check that passes."""
    labels = [
        F.when(
            is_violated,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, is_violated in checks
    ]
    return F.inline(F.array(*labels))
