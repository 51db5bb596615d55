"""Read tables from an input directory.

Each table is a Parquet file or directory ``NAME.parquet``. A raw table may instead be a stored
table ``NAME``, so the output directory of a load or repair can be the input of any job.
"""

import hashlib
from collections.abc import Iterable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.folders import qualify_path, exists
from tallyhouse.sources.schemas import RAW_TABLES, TableSpec
from tallyhouse.sources.tables import open_table

RawTables = Mapping[TableSpec, DataFrame]


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def resolve_table_paths(spark: SparkSession, input_dir: str, name: str) -> list[str]:
    """Return a table's data paths, or raise ``FileNotFoundError`` if it does not exist."""
    if (stored_table := open_table(spark, input_dir, name)).exists:
        return stored_table.folders
    if not exists(spark, table_path(input_dir, name)):
        raise FileNotFoundError(f"{input_dir} holds no table {name}")
    return [table_path(input_dir, name)]


def read_raw(spark: SparkSession, input_dir: str, table: TableSpec) -> DataFrame:
    """Read a raw table with its declared schema."""
    stored_table = open_table(spark, input_dir, table.name)
    if stored_table.exists:
        return stored_table.read().select(table.columns)
    return spark.read.schema(table.schema).parquet(table_path(input_dir, table.name))


def read_inbound(spark: SparkSession, input_dir: str, table: TableSpec) -> DataFrame:
    """Read a raw table's inbound records as unvalidated strings."""
    path = table_path(input_dir, table.inbound_name)
    return spark.read.schema(table.inbound_schema).parquet(path)


class RawTableCatalog(dict[TableSpec, DataFrame]):
    """Lazily opened raw tables of a directory, so a job requires only the tables it uses."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        super().__init__()
        self._spark = spark
        self._input_dir = input_dir

    def __missing__(self, table: TableSpec) -> DataFrame:
        return self.setdefault(table, read_raw(self._spark, self._input_dir, table))


def require_separate_output(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> str:
    """Resolve the output directory, raising ``ValueError`` if it is the input directory.

    For jobs that would apply their changes twice if they read their own output.
    """
    if output_dir and qualify_path(spark, output_dir) == qualify_path(spark, input_dir):
        raise ValueError("this job must write to another folder than the one it reads")
    return resolve_output_dir(spark, output_dir)


def link_raw_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    tables: Iterable[TableSpec] = RAW_TABLES,
) -> str:
    """Link the raw tables into the output directory without copying, making it a complete input.

    An existing output table is preserved, including any later changes. It is reset only if it was
    linked and the input has since changed. Returns the output directory.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    paths_by_table = {}
    if qualify_path(spark, output_dir) == qualify_path(spark, input_dir):
        return output_dir
    for table in tables:
        with suppress(FileNotFoundError):
            paths_by_table[table] = resolve_table_paths(spark, input_dir, table.name)
    input_hash = _hash_file_metadata(
        spark, [path for paths in paths_by_table.values() for path in paths]
    )
    for table, paths in paths_by_table.items():
        target = open_table(spark, output_dir, table.name)
        if not target.exists or target.notes.get("origin", input_hash) != input_hash:
            target.point_at(paths, table.schema, origin=input_hash)
    return output_dir


def compute_fingerprint(
    spark: SparkSession, input_dir: str, tables: Iterable[TableSpec], *settings: object
) -> str:
    """Return a short hash of the current state of the given raw tables and any settings.

    A job that finds a matching fingerprint in its output is resuming the same work. Only file
    paths, sizes and modification times are read.
    """
    paths = [
        path
        for table in tables
        for path in resolve_table_paths(spark, input_dir, table.name)
    ]
    return hashlib.sha256(
        repr((_hash_file_metadata(spark, paths), *settings)).encode()
    ).hexdigest()[:16]


def content_digest(rows: DataFrame) -> str:
    """Return the sum of row hashes, a checksum independent of row order and file layout."""
    hash_inputs = [expr for name in rows.columns for expr in (F.isnull(name), name)]
    return str(
        rows.agg(F.sum(F.xxhash64(*hash_inputs).cast("decimal(20,0)"))).first()[0]
    )


def _hash_file_metadata(spark: SparkSession, paths: list[str]) -> int | None:
    if not paths:
        return None
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
