"""Newly arrived files processed exactly once with Structured Streaming.

The storage listing arrives as a stream. Files are selected by bucket and pattern,
deduplicated by path in the query's state (so a file listed again is not processed
twice, also across restarts), their CSV data rows are counted in Arrow batches, and
the results go to a Parquet sink whose checkpoint makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeward.sources.files import csv_record_counts, glob_regex


def ingest_arrivals(listing: DataFrame, sink_dir: str, checkpoint_dir: str, bucket: str = "landing",
                    file_pattern: str = "policy_feed/run_dt=*/*.csv", available_now: bool = True) -> StreamingQuery:
    """Count the data rows of each newly arrived matching file, once per path."""
    files = listing.where((F.col("bucket") == bucket) & F.col("path").rlike(glob_regex(file_pattern))) \
        .dropDuplicates(["path"])
    counted = csv_record_counts(files, keep=("modified",))
    writer = counted.writeStream.format("parquet").option("path", sink_dir) \
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    try:
        return spark.read.parquet(sink_dir)
    except AnalysisException:
        return spark.createDataFrame([], "path string, modified timestamp, data_rows bigint")
