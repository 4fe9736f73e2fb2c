"""Batch and streaming readers for Parquet inputs with explicit schemas."""

import math
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyrail.schemas import TABLES
from tallyrail.sources.files import Location, publish_atomically, write_parquet

# Input size limit per micro-batch, for each core in the cluster.
MICRO_BATCH_BYTES_PER_CORE = 128 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read only the columns in ``schema``, in schema order."""
    return spark.read.schema(schema).parquet(path).selectExpr(*schema.names)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table declared in :data:`tallyrail.schemas.TABLES`."""
    return read_parquet(spark, table_path(data_dir, table_name), TABLES[table_name])


def file_stream(spark: SparkSession, max_files: int | None = None) -> DataStreamReader:
    """Return a stream reader that limits micro-batches by ``max_files`` if set, else by bytes."""
    # By default, Spark ignores new files whose timestamp is more than a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    num_cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", num_cores * MICRO_BATCH_BYTES_PER_CORE)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    if Location(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file name to a glob.
        path = re.sub("([^/]+)$", r"{\1}", path)
    return (
        file_stream(spark, max_files)
        .schema(schema)
        .parquet(path)
        .selectExpr(*schema.names)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the declared tables as a stream."""
    return stream_parquet(spark, table_path(data_dir, table_name), TABLES[table_name])


def stream_in_micro_batches(
    spark: SparkSession, data_dir: str, table_name: str, num_batches: int, work_dir: str
) -> DataFrame:
    """Stream a table in approximately ``num_batches`` micro-batches.

    Micro-batches read whole files, so a table with too few files is first repartitioned and
    written under ``work_dir``.
    """
    df = read_table(spark, data_dir, table_name)
    path = table_path(data_dir, table_name)
    num_files = len(df.inputFiles())
    if num_files < num_batches:
        parent = Location(spark, work_dir)
        repartitioned = df.repartition(num_batches)
        publish_atomically(
            parent,
            "increments",
            lambda staging_dir: write_parquet(repartitioned, staging_dir),
        )
        path = (parent / "increments").path
        num_files = num_batches
    return stream_parquet(
        spark, path, TABLES[table_name], math.ceil(num_files / num_batches)
    )


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, e.g. job counters, without starting Python workers."""
    structs = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    return spark.range(0, 1, 1, 1).select(F.inline(structs))
