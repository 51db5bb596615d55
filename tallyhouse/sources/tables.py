"""Partitioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old rows before the new ones exist. Instead, every
write goes to a new directory, and a commit log entry then records the path of each partition. A
job that fails midway leaves the previous version intact. Reads are plain scans of those paths.
"""

import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import diff_by_key, filter_by_keys, union_by_name
from tallyhouse.operators.sieve import split
from tallyhouse.session import (
    PARQUET_CODEC,
    resolve_output_dir,
    scratch_table,
    run_concurrently,
)
from tallyhouse.sources.folders import qualify_path, list_names
from tallyhouse.sources.journal import CommitLog

# Partition names for an unpartitioned table and for rows with a null date.
BASE, UNDATED = "base", "undated"
# Control columns: a row's target partition, and a tombstone flag that deletes its key from it.
PART, REMOVED = "part", "removed"
# Suffix of an overflow partition, which holds the rows last touched by ``upsert_in_turns``.
OVERFLOW_SUFFIX = "-annex"

_EMPTY_TABLE_STATE = {"schema": None, "parts": {}, "notes": {}}


class DuplicateKeyError(ValueError):
    """Raised when rows cannot be published because they contain duplicate keys."""


def find_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the key values that occur more than once, with their ``count``."""
    return rows.groupBy(*key).count().filter(F.col("count") > 1)


def assign_partition(rows: DataFrame, date_col: Column) -> DataFrame:
    """Add the partition column, derived from a day or month. Null dates map to ``UNDATED``."""
    return rows.withColumn(PART, F.coalesce(date_col.cast("string"), F.lit(UNDATED)))


def build_tombstones(rows: DataFrame, key: Sequence[str], dates: Column) -> DataFrame:
    """Build tombstones that delete each key, if present, from the partitions in array ``dates``."""
    tombstones = rows.select(
        *key, F.explode(dates).alias(PART), F.lit(True).alias(REMOVED)
    )
    return assign_partition(tombstones, F.col(PART))


def collect_partition_names(rows: DataFrame) -> list[str]:
    """Collect the distinct partition names. Partitions are date-based, so the list is small."""
    return [name for (name,) in rows.select(PART).distinct().collect()]


def _assign_overflow_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn(PART, F.concat(PART, F.lit(OVERFLOW_SUFFIX)))


def _get_upsert_rows(changes: DataFrame) -> DataFrame:
    rows = changes.filter(F.isnull(REMOVED)) if REMOVED in changes.columns else changes
    return rows.drop(REMOVED)


class StoredTable:
    """A table of named partitions, usually days or months. Writes touch only affected partitions.

    Every write accepts ``notes``, metadata that is committed atomically with the rows. Jobs record
    their progress there, so that they neither lose nor repeat work after a restart.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._journal = CommitLog(spark, f"{path}/journal")

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    @property
    def parts(self) -> dict[str, str]:
        """The path of each partition, which changes whenever the partition is rewritten."""
        return self._state["parts"]

    @property
    def folders(self) -> list[str]:
        """The current version's paths. Others under ``data`` are from old versions or failed jobs."""
        return [self._resolved(path) for path in self.parts.values()]

    @property
    def notes(self) -> dict[str, Any]:
        return self._state["notes"]

    def read(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the named partitions."""
        return self._read_version(self._state, names)

    def read_first(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the first committed version of the table."""
        return self._read_version(self._journal.entry(1), names)

    def changed_parts(self, since: Mapping[str, str] | None = None) -> list[str]:
        """Return the partitions written or dropped after the ``parts`` snapshot ``since``.

        Compares against the first version by default.
        """
        since = self._journal.entry(1)["parts"] if since is None else since
        return sorted({name for name, _ in since.items() ^ self.parts.items()})

    def net_changes(
        self,
        key: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Diff the first and current versions by key, reading only changed partitions.

        ``prefilter`` is applied to both versions and may drop keys that cannot have changed.
        """
        names = self.changed_parts()
        versions = self.read_first(names), self.read(names)
        return diff_by_key(*(map(prefilter, versions) if prefilter else versions), key)

    def replace(
        self, rows: DataFrame, unique: Sequence[str] = (), **notes: Any
    ) -> None:
        """Overwrite all rows and metadata. Fails if the key ``unique`` has duplicates."""
        self.prepare(rows, unique, **notes)()

    def prepare(
        self, rows: DataFrame, unique: Sequence[str] = (), **notes: Any
    ) -> Callable[[], None]:
        """Write and validate the data for ``replace``, and return a callable that commits it."""
        partitions = (
            self._write_parts(rows)
            if PART in rows.columns
            else {BASE: self._write(rows, BASE)}
        )
        new_state = {
            "schema": rows.drop(PART).schema.jsonValue(),
            "parts": partitions,
            "notes": notes,
        }
        if unique:
            duplicates = find_duplicate_keys(self._read_version(new_state), *unique)
            if examples := duplicates.orderBy(*unique).take(5):
                raise DuplicateKeyError(
                    f"{self.path} not published; keys repeat: {examples}"
                )
        return partial(self._journal.add, new_state)

    def start_with(self, compute: Callable[[], DataFrame]) -> None:
        """Create the table from ``compute()`` if it does not exist."""
        if not self.exists:
            self.replace(compute())

    def point_at(self, paths: Sequence[str], schema: StructType, **notes: Any) -> None:
        """Replace the table with references to external Parquet files, without copying them."""
        partitions = {
            f"linked-{n}": qualify_path(self.spark, path)
            for n, path in enumerate(paths)
        }
        self._journal.add(
            {"schema": schema.jsonValue(), "parts": partitions, "notes": notes}
        )

    def put(self, name: str, rows: DataFrame, **notes: Any) -> None:
        """Append rows as a named partition. Idempotent: reusing a name overwrites the partition."""
        self._commit(rows, self.parts | {name: self._write(rows, name)}, notes)

    def put_parts(
        self,
        rows: DataFrame,
        drop: Iterable[str] = (),
        regroup: bool = True,
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows``, remove those in ``drop`` and keep the rest.

        Rows read directly from stored partitions can skip the rebalance with ``regroup=False``.
        """
        retained = {name: self.parts[name] for name in sorted(self.parts.keys() - drop)}
        self._commit(rows, retained | self._write_parts(rows, regroup), notes)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        names: list[str] | None = None,
        **notes: Any,
    ) -> None:
        """Insert, update and delete by key, reading and writing only the affected partitions.

        ``changes`` holds at most one row per key with its partition assigned, plus a tombstone for
        every other partition that may contain the key. A caller that has already materialised
        the changes may pass their partition ``names``.
        """
        if not self.parts:
            names = []
        elif names is None:
            changes = scratch_table(changes)
            names = collect_partition_names(changes)
        rows = _get_upsert_rows(changes)
        if existing_partitions := [name for name in names if name in self.parts]:
            unchanged = filter_by_keys(
                self.read_placed(existing_partitions), changes, *key, how="anti"
            )
            rows = unchanged.unionByName(rows)
        self.put_parts(rows, drop=names, **notes)

    def upsert_in_turns(
        self,
        changes: DataFrame,
        key: Sequence[str],
        batch_col: str,
        notes: Mapping[Any, dict[str, Any]],
    ) -> None:
        """Upsert materialised changes in batches, one per ``batch_col`` value, with its ``notes``.

        The first batch moves the rows affected by any batch into overflow partitions, and later
        batches rewrite only those. All other rows are thus written once and never shuffled. Any of
        them left in overflow by an earlier call return to their main partition in that write.
        """
        changes = _assign_overflow_partition(changes)
        overflow_by_batch = dict(
            changes.groupBy(batch_col).agg(F.collect_set(PART)).collect()
        )
        main_partitions = {
            name.removesuffix(OVERFLOW_SUFFIX)
            for names in overflow_by_batch.values()
            for name in names
        }
        partitions_to_split = [
            name
            for name in self.parts
            if name.removesuffix(OVERFLOW_SUFFIX) in main_partitions
        ]
        for batch_id, batch_notes in notes.items():
            batch_changes = changes.filter(F.col(batch_col) == batch_id).drop(batch_col)
            if not partitions_to_split:
                self.upsert(
                    batch_changes,
                    key,
                    overflow_by_batch.get(batch_id, []),
                    **batch_notes,
                )
                continue
            existing = self.read_placed(partitions_to_split).withColumn(
                PART, F.replace(PART, F.lit(OVERFLOW_SUFFIX))
            )
            affected, unaffected = split(existing, changes, key)
            affected = filter_by_keys(
                _assign_overflow_partition(affected), batch_changes, *key, how="anti"
            ).unionByName(_get_upsert_rows(batch_changes))
            writes = partial(self._write_parts, affected), partial(
                self._write_parts, unaffected, False
            )
            overflow_paths, main_paths = run_concurrently(self.spark, *writes)
            retained = {
                name: path
                for name, path in self.parts.items()
                if name not in partitions_to_split
            }
            self._commit(affected, retained | overflow_paths | main_paths, batch_notes)
            partitions_to_split = []

    def exchange(
        self,
        old: DataFrame,
        new: DataFrame,
        key: Sequence[str],
        date_col: Column,
        **notes: Any,
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, rewriting only partitions that differ."""
        diff = scratch_table(diff_by_key(old, new, key))
        before, after = (
            diff.dropna(subset=c).select(f"{c}.*") for c in ("before", "after")
        )
        changes = union_by_name(
            [
                assign_partition(after, date_col),
                build_tombstones(before, key, F.array(date_col)),
            ]
        )
        self.upsert(changes, key, collect_partition_names(changes), **notes)

    def read_placed(self, names: Sequence[str]) -> DataFrame:
        """Read the named partitions, including the partition column."""
        hive_partitions = [
            name for name in names if self.parts[name].endswith(f"/{PART}={name}")
        ]
        partition_from_path = F.regexp_extract(
            "_metadata.file_path", f"/{PART}=([^/]+)/[^/]+$", 1
        )
        other_dfs = [
            assign_partition(self.read([name]), F.lit(name))
            for name in names
            if name not in hive_partitions
        ]
        return union_by_name(
            [
                assign_partition(self.read(hive_partitions), partition_from_path),
                *other_dfs,
            ]
        )

    @property
    def _state(self) -> dict[str, Any]:
        return self._journal.latest or _EMPTY_TABLE_STATE

    def _commit(
        self, rows: DataFrame, partitions: dict[str, str], notes: dict[str, Any]
    ) -> None:
        """Commit with a merged schema. Columns missing from a partition are read as null."""
        schema = rows.drop(PART).schema.jsonValue()
        existing_fields = self._state["schema"]["fields"] if self.exists else []
        schema["fields"] = list(
            {f["name"]: f for f in existing_fields + schema["fields"]}.values()
        )
        self._journal.add(
            {"schema": schema, "parts": partitions, "notes": self.notes | notes}
        )

    def _write(self, rows: DataFrame, prefix: str) -> str:
        data_dir = f"data/{prefix}-{uuid.uuid4().hex}"
        rows.write.parquet(self._resolved(data_dir), compression=PARQUET_CODEC)
        return data_dir

    def _write_parts(self, rows: DataFrame, regroup: bool = True) -> dict[str, str]:
        """Write rows by partition and return each partition's path.

        ``regroup`` rebalances each partition into evenly sized files, sorted by the first column.
        """
        data_dir = f"data/parts-{uuid.uuid4().hex}"
        if regroup:
            rows = rows.hint("rebalance", PART).sortWithinPartitions(
                PART, rows.columns[0]
            )
        rows.write.partitionBy(PART).parquet(
            self._resolved(data_dir), compression=PARQUET_CODEC
        )
        dir_entries = [
            name.partition("=")
            for name in list_names(self.spark, self._resolved(data_dir))
        ]
        return {
            name: f"{data_dir}/{PART}={name}"
            for column, _, name in dir_entries
            if column == PART
        }

    def _resolved(self, path: str) -> str:
        return f"{self.path}/{path}" if path.startswith("data/") else path

    def _read_version(
        self, state: dict[str, Any], names: Iterable[str] | None = None
    ) -> DataFrame:
        if state["schema"] is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        partitions = state["parts"]
        selected = partitions if names is None else sorted(partitions.keys() & names)
        reader = self.spark.read.schema(StructType.fromJson(state["schema"]))
        return reader.parquet(*[self._resolved(partitions[name]) for name in selected])


def open_table(spark: SparkSession, output_dir: str | None, name: str) -> StoredTable:
    return StoredTable(spark, f"{resolve_output_dir(spark, output_dir)}/{name}")


def publish(
    rows: DataFrame,
    output_dir: str | None,
    name: str,
    unique: Sequence[str] = (),
    **notes: Any,
) -> DataFrame:
    """Overwrite the stored table ``name`` and return its new contents."""
    table = open_table(rows.sparkSession, output_dir, name)
    table.replace(rows, unique, **notes)
    return table.read()


def publish_once(
    spark: SparkSession, output_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table, computing and publishing it first if missing, so that a job can resume."""
    table = open_table(spark, output_dir, name)
    table.start_with(compute)
    return table.read()
