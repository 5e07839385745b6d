"""Parquet I/O: read input tables from a data directory, and overwrite or append to outputs."""

from collections.abc import Sequence
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tastemill.schema import TABLE_SCHEMAS
from tastemill.sources import files

MAX_BATCH_BYTES = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        join(data_dir, f"{name}.parquet")
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether an optional table exists in ``data_dir``."""
    return files.exists(spark, join(data_dir, f"{name}.parquet"))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).filter("false")


def read_lines(
    spark: SparkSession, data_dir: str, name: str = "log_lines"
) -> DataFrame:
    """Read a table of log lines, repartitioning if the scan would use at most half the cores.

    Lines compress about 10x and are slow to parse, so even a few megabytes make a long-running task.
    """
    lines = read_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores)
        if lines.rdd.getNumPartitions() <= num_cores // 2
        else lines
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream with a bounded micro-batch size."""
    # File streams need a directory or a glob, not a file path. This glob matches either layout.
    pattern = join(data_dir, f"{{{name}}}.parquet")
    return (
        file_stream(spark, max_batch_bytes).schema(TABLE_SCHEMAS[name]).parquet(pattern)
    )


def file_stream(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Return a file stream reader, overriding Spark's default of skipping week-old files."""
    return spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge="36500d"
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored table."""
    spark = rows.sparkSession
    with files.replacing(spark, path) as staging_path:
        rows.write.partitionBy(*partition_by).parquet(staging_path)
    stored_df = spark.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def append_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Append ``rows`` to the table at ``path`` under a new ``write_id`` and return that ID.

    Spark's append mode shares one temporary directory among all writers of a table. To support
    concurrent appends, each write uses its own staging directory and then moves its completed
    partitions into the table.
    """
    spark = rows.sparkSession
    write_id = files.generate_unique_name()
    partition_cols = [*partition_by, "write_id"]
    with files.staging(spark, path) as staging_path:
        rows.withColumn("write_id", F.lit(write_id)).write.partitionBy(
            *partition_cols
        ).parquet(staging_path)
        for partition_dir in files.list_descendants(
            spark, staging_path, len(partition_cols)
        ):
            files.publish(
                spark, join(staging_path, partition_dir), join(path, partition_dir)
            )
    return write_id
