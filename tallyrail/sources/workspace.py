"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyrail.operators.partitioning import estimated_bytes, is_stored
from tallyrail.session import cached, is_local, overridden
from tallyrail.sources.files import Location, write_parquet

CACHED_BYTES_PER_CORE = 256 * 2**20


def shared_folder(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session without that setting falls back on a temporary folder.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return Location(spark, path)
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Location(spark, _local_folder())


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyrail-")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique output path in the shared directory for one job run."""
    return (shared_folder(spark) / f"{job_name}-{uuid.uuid4().hex}").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This truncates the lineage in a way that survives executor loss, freezes any sampled results,
    and gives the planner accurate size statistics. The files are kept until the application ends;
    upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    with overridden(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return _write_and_read_back(rows, shared_folder(spark).scratch())


@contextmanager
def reusable(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute a DataFrame once for multiple outputs: cache it if small, else stage it as Parquet.

    Data that is already cached or stored is not copied. The first action populates the cache, so
    run it on its own: concurrent actions may each recompute the DataFrame.
    """
    spark = rows.sparkSession
    if is_stored(rows):
        yield rows
    elif (
        estimated_bytes(rows)
        <= spark.sparkContext.defaultParallelism * CACHED_BYTES_PER_CORE
    ):
        with cached(rows):
            yield rows
    else:
        with shared_folder(spark).staging() as staging_dir:
            yield _write_and_read_back(rows, staging_dir)


def _write_and_read_back(rows: DataFrame, folder: Location) -> DataFrame:
    write_parquet(rows, folder / "rows")
    return rows.sparkSession.read.schema(rows.schema).parquet((folder / "rows").path)
