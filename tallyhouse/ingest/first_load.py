"""Schema validation and column profiling for the initial load of a raw table."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.sources.files import table_path
from tallyhouse.sources.schemas import DATE, TEXT, TIME, TableSpec


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a file or has a different type."""


def read_verified(spark: SparkSession, input_dir: str, table: TableSpec) -> DataFrame:
    """Read a table's files, validating that each has the declared columns and types.

    Given an explicit schema, Spark silently fills a missing column with nulls, and a merged schema
    hides a column that only some files lack. To detect such files, the table is read again with a
    default for every column: a file with a missing column then has a higher non-null count.
    """
    path = table_path(input_dir, table.name)
    df = spark.read.schema(table.schema).parquet(path)
    try:
        _validate_schema(spark, path, table)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return df
    defaults_df = spark.read.schema(_schema_with_defaults(table)).parquet(path)
    non_null_counts = [
        source_df.groupBy("_metadata.file_path").agg(*map(F.count, table.columns))
        for source_df in (defaults_df, df)
    ]
    for (incomplete_file,) in (
        non_null_counts[0]
        .subtract(non_null_counts[1])
        .select(_uri_to_path("file_path"))
        .take(1)
    ):
        _validate_schema(spark, incomplete_file, table)
    return df


def profile_columns(df: DataFrame, table: TableSpec) -> DataFrame:
    """Compute each column's row count, null count and maximum string length in one pass."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.max(F.length(field.name if field.type == TEXT else F.lit(None))).alias(
                "max_length"
            ),
        )
        for field in table.fields
    ]
    profile = df.agg(F.array(*column_stats).alias("columns"))
    return profile.select(F.lit(table.name).alias("table_name"), F.inline("columns"))


def _validate_schema(spark: SparkSession, path: str, table: TableSpec) -> None:
    actual_types = dict(spark.read.option("mergeSchema", True).parquet(path).dtypes)
    mismatches = [
        f"{field.name} should be {field.type.simpleString()} but is {actual}"
        for field in table.fields
        if (actual := actual_types.get(field.name, "missing"))
        != field.type.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")


def _schema_with_defaults(table: TableSpec) -> StructType:
    def with_default(field: StructField) -> StructField:
        value = "'2000-01-01'" if field.dataType in (DATE, TIME) else "0"
        metadata = {
            "EXISTS_DEFAULT": f"CAST({value} AS {field.dataType.simpleString()})"
        }
        return StructField(field.name, field.dataType, metadata=metadata)

    return StructType(list(map(with_default, table.schema)))


def _uri_to_path(uri: str) -> Column:
    """Decode a file URI to a path, preserving ``+``, which means a space only in query strings."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
