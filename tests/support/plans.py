"""Capture a job's intermediate plans, I/O and row counts, which its final plan does not show."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter, SparkSession

from tests.support.results import physical_plan


@contextmanager
def stored_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed inside the block."""
    plans: list[str] = []

    def spy_on(target_class: type, method: str) -> None:
        original = getattr(target_class, method)

        def wrapper(self, *args, **kwargs):
            plans.append(
                physical_plan(self._df if target_class is DataFrameWriter else self)
            )
            return original(self, *args, **kwargs)

        patch.setattr(target_class, method, wrapper)

    with pytest.MonkeyPatch.context() as patch:
        spy_on(DataFrameWriter, "parquet")
        spy_on(DataFrameWriter, "csv")
        spy_on(type(spark.range(0)), "checkpoint")
        yield plans


@contextmanager
def table_traffic(table: str) -> Iterator[Counter]:
    """Count the Parquet files read from and the rows written to a table inside the block."""
    io_metrics = Counter()
    original = DataFrameReader.parquet
    existing_files = set(Path(table).rglob("*.parquet"))

    def wrapper(self, *paths, **options):
        table_paths = [path for path in paths if path.startswith(table)]
        io_metrics["files_read"] += sum(
            len(list(Path(path).glob("*.parquet"))) for path in table_paths
        )
        return original(self, *paths, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameReader, "parquet", wrapper)
        yield io_metrics
    new_files = set(Path(table).rglob("*.parquet")) - existing_files
    io_metrics["rows_written"] = sum(
        pq.read_metadata(file).num_rows for file in new_files
    )


@contextmanager
def rows_given_to(
    spark: SparkSession, method: str, *columns: str
) -> Iterator[list[int]]:
    """Record the row count each time ``method`` is called on a DataFrame that has ``columns``."""
    row_counts = []
    dataframe_class = type(spark.range(0))
    original = getattr(dataframe_class, method)

    def wrapper(self, *args, **kwargs):
        if set(columns) <= set(self.columns):
            row_counts.append(self.count())
        return original(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_class, method, wrapper)
        yield row_counts
