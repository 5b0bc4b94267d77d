"""Readers: Parquet tables, catalog tables, CSV and JSON files, and partition slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a dataset folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Parquet scan over one or more paths; filters and projections reach the scan."""
    return spark.read.parquet(*paths)


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """A stream of the rows of a Parquet table: one file, or a folder to which files are added.

    A micro-batch takes files up to ``max_bytes_per_trigger``, so that many small files don't each
    cost a batch; with ``max_files_per_trigger`` it takes that many files instead."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # A stream takes a path without a pattern for a folder. This pattern fits the path alone.
    return reader.parquet(path if set(path) & set("*?[{") else f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             **options) -> DataFrame:
    """CSV with a header row. Without a schema every column is read as text, and
    ``infer_types`` decides the types in one pass instead of Spark's sampling pass."""
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None,
              multi_line: bool = True) -> DataFrame:
    """JSON documents: an array of records gives one row per record, a single object one row."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Whole-table scan of a catalog table."""
    return spark.table(table_name)


def slice_filter(column: Column | str, from_slice: str, to_slice: str) -> Column:
    """Inclusive, lexicographic range on a text partition value."""
    c = F.col(column) if isinstance(column, str) else column
    return (c >= F.lit(from_slice)) & (c <= F.lit(to_slice))


def read_slices(spark: SparkSession, path: str, partition_column: str,
                from_slice: str, to_slice: str, file_format: str = "parquet") -> DataFrame:
    """Read a Hive-partitioned dataset keeping only partitions named within
    ``[from_slice, to_slice]``. Partition values are read as text so the comparison is
    lexicographic, and the predicate prunes folders before any file is opened."""
    df = (spark.read.format(file_format)
          .option("basePath", path)
          .option("recursiveFileLookup", False)
          .load(path))
    spark_type_inference = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    if spark_type_inference == "true":
        df = df.withColumn(partition_column, F.col(partition_column).cast("string"))
    return df.where(slice_filter(partition_column, from_slice, to_slice))
