"""Sorted CSV exports whose datasets are replaced together atomically.

Files are UTF-8 with a header, quoted as in RFC 4180. Null is an empty field and an empty string
is "". Each dataset is sorted across its files, which should be read in file name order.
"""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.session import run_concurrently
from tallyhouse.sources.journal import CommitLog

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_export(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> None:
    """Write each sorted dataset to its own directory, then publish them all in one commit."""
    export_id = uuid.uuid4().hex
    writes = [
        partial(
            df.write.options(**CSV_OPTIONS).csv,
            f"{output_dir}/exports/{export_id}/{dataset}",
        )
        for dataset, df in datasets.items()
    ]
    run_concurrently(spark, *writes)
    schemas = {dataset: df.schema.jsonValue() for dataset, df in datasets.items()}
    CommitLog(spark, f"{output_dir}/exports/journal").add(
        {"folder": export_id, "schemas": schemas}
    )


def read_export(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the latest export's datasets. Sort by ``file`` and ``line`` to restore row order."""
    if (latest := CommitLog(spark, f"{output_dir}/exports/journal").latest) is None:
        raise FileNotFoundError(f"nothing has been exported to {output_dir}")
    # Empty fields are null for any nullValue; a random sentinel stops "" being read as null too.
    options = CSV_OPTIONS | {"multiLine": True, "nullValue": uuid.uuid4().hex}
    order_cols = {
        "file": F.col("_metadata.file_name"),
        "line": F.monotonically_increasing_id(),
    }
    return {
        dataset: spark.read.schema(StructType.fromJson(schema))
        .options(**options)
        .csv(f"{output_dir}/exports/{latest['folder']}/{dataset}")
        .withColumns(order_cols)
        for dataset, schema in latest["schemas"].items()
    }
