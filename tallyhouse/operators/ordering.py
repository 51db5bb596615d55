"""Skew-tolerant row numbers, running aggregates and lags that never sort a hot key in one task.

A plain window sends all rows of a key to one task, and an unpartitioned window sends the whole
table. Here the rows of hot keys are range-partitioned into slices by their sort order. Windows run
within each slice, and the result is combined with a one-row aggregate of the key's preceding
slices. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import coalesce_zero
from tallyhouse.operators.joins import join_null_safe, union_by_name
from tallyhouse.session import checkpoint, get_shuffle_partitions

SLICES_PER_PARTITION = 2

# Spark sizes partitions by compressed bytes, but rows need many times that memory during a sort.
ROWS_PER_TASK = 200_000

# A key is hot if it would fill a quarter of an average partition.
SAMPLES_PER_PARTITION = 64
HOT_KEY_MIN_SAMPLES = 16

_PLACE, _SLICE, _UNSLICED = "_place", "_slice", -1


@dataclass(frozen=True)
class RunningAggregate:
    """A window computation over the current row and the rows preceding it."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    fold_summaries: Callable[[str], Column]
    add_carried: Callable[[Column, Column], Column]


def row_number() -> RunningAggregate:
    return RunningAggregate(
        lambda w: F.row_number().over(w).cast("long"), F.count("*"), F.sum, _add_offset
    )


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum up to and including the current row. Nulls count as 0."""
    return RunningAggregate(
        lambda w: coalesce_zero(F.sum(value).over(_cumulative_frame(w))),
        F.sum(value),
        F.sum,
        _add_offset,
    )


def previous_row(*columns: Column | str) -> RunningAggregate:
    """Return the previous row's columns as a struct, or null for the first row of a key."""
    row_struct = F.struct(*columns)
    return RunningAggregate(
        lambda w: F.lag(row_struct).over(w),
        F.max_by(row_struct, _PLACE),
        _last_non_null,
        F.coalesce,
    )


def running_min(value: Column) -> RunningAggregate:
    """Return the minimum non-null value up to and including the current row."""
    return RunningAggregate(
        lambda w: F.min(value).over(_cumulative_frame(w)), F.min(value), F.min, F.least
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum non-null value up to and including the current row."""
    return RunningAggregate(
        lambda w: F.max(value).over(_cumulative_frame(w)),
        F.max(value),
        F.max,
        F.greatest,
    )


@dataclass(frozen=True)
class OrderedRows:
    """Rows in a fixed order within each key. Chained steps share one shuffle and one sort."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    def with_running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add one column per running aggregate."""
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        local_df = self.sliced.withColumns(
            {name: agg.within_slice(slice_window) for name, agg in aggregates.items()}
        )
        if not self.has_slices:
            return replace(self, sliced=local_df)
        # Safe to broadcast: at most one row per slice plus one per hot key, and the partition
        # count bounds both.
        carried_df = F.broadcast(self._carried_in(aggregates))
        combined_df = join_null_safe(
            local_df, carried_df, [_SLICE, *self.keys], "left"
        ).withColumns(
            {
                name: agg.add_carried(F.col(name), F.col("_carried")[name])
                for name, agg in aggregates.items()
            }
        )
        return replace(self, sliced=combined_df.drop("_carried"))

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def pieces(self, *aggregates: Column) -> DataFrame:
        """Aggregate per key and slice. The ``piece`` column gives the order of the results."""
        aggregated_df = self.sliced.groupBy(*self.keys, _SLICE).agg(*aggregates)
        return aggregated_df.withColumnRenamed(_SLICE, "piece")

    def _carried_in(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        key_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_slices = key_window.rowsBetween(Window.unboundedPreceding, -1)
        carried_columns = [
            agg.fold_summaries(name).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        return (
            self.sliced.filter(F.col(_SLICE) != _UNSLICED)
            .withColumn(_PLACE, F.struct(*self.order))
            .groupBy(*self.keys, _SLICE)
            .agg(*[agg.slice_summary.alias(name) for name, agg in aggregates.items()])
            .select(_SLICE, *self.keys, F.struct(*carried_columns).alias("_carried"))
        )


def order_rows(
    rows: DataFrame, order: Sequence[str], keys: Sequence[str] = ()
) -> OrderedRows:
    """Order rows by ``order``, ascending with nulls first, within each key or globally.

    ``order`` must be unique within a key. ``rows`` is read several times, so checkpoint it first
    if it is expensive to compute.
    """
    if not keys:
        return OrderedRows(_range_partition(rows, order), keys, order, has_slices=True)
    key_hash = F.xxhash64(*keys)
    unsliced_df = rows.withColumn(_SLICE, F.lit(_UNSLICED))
    row_count = rows.count()
    hot_hashes = _find_hot_values(rows, row_count, key_hash)
    if not hot_hashes:
        return OrderedRows(
            _repartition_by_keys(unsliced_df, row_count, keys),
            keys,
            order,
            has_slices=False,
        )
    is_hot = key_hash.isin(hot_hashes)
    sliced_df = union_by_name(
        [
            unsliced_df.filter(~is_hot),
            _range_partition(rows.filter(is_hot), [*keys, *order]),
        ]
    )
    return OrderedRows(
        _repartition_by_keys(sliced_df, row_count, [*keys, _SLICE]),
        keys,
        order,
        has_slices=True,
    )


def _repartition_by_keys(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Run the windows' shuffle explicitly, scaling the partition count with the row count."""
    if row_count <= ROWS_PER_TASK:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(ceil(row_count / ROWS_PER_TASK), parallelism), *keys)


def _find_hot_values(rows: DataFrame, row_count: int, value: Column) -> list[int]:
    """Detect hot values from a fixed-size sample. Returns at most about four per partition."""
    sample_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    sample_df = rows.select(value.alias("value")).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    hot_df = (
        sample_df.groupBy("value").count().filter(F.col("count") >= HOT_KEY_MIN_SAMPLES)
    )
    return [row.value for row in hot_df.collect()]


def _range_partition(rows: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Range-partition into slices and checkpoint, since range bounds vary between evaluations."""
    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    partitioned_df = rows.repartitionByRange(num_slices, *sort_key)
    return checkpoint(partitioned_df.withColumn(_SLICE, F.spark_partition_id()))


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _add_offset(local: Column, carried: Column) -> Column:
    return local + coalesce_zero(carried)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)
