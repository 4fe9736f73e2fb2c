"""Path utilities and atomic directory writes for Spark's configured file system."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallyrail.session import overridden


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of this path."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, parent_dir) / f"_{name}.{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def staging(self) -> Iterator["Location"]:
        """Yield a unique hidden staging path under this directory, deleted recursively on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._file_system.delete(staging_dir._hadoop_path, True)

    def scratch(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        scratch_dir = self / f"scratch-{uuid.uuid4().hex}"
        self._file_system.mkdirs(scratch_dir._hadoop_path)
        self._file_system.deleteOnExit(scratch_dir._hadoop_path)
        return scratch_dir


def publish_atomically(
    parent: Location, name: str, write_fn: Callable[[Location], None]
) -> bool:
    """Publish directory ``name`` with a single rename unless it exists. Return True if written.

    This makes reruns idempotent: an interrupted run leaves either the complete directory or
    nothing visible to readers, and existing output is never overwritten.
    """
    target = parent / name
    if target.exists():
        return False
    with parent.staging() as staging_dir:
        write_fn(staging_dir)
        staging_dir.move_to(target)
    return True


def publish_partitioned(
    df: DataFrame, parent: Location, partition_col: str, name: str
) -> bool:
    """Like :func:`publish_atomically`, but write ``<partition_col>=<value>/<name>`` per value."""
    with parent.staging() as staging_dir:
        write_parquet(df, staging_dir, partition_col)
        unpublished = [
            p for p in staging_dir.names() if not (parent / p / name).exists()
        ]
        for partition in unpublished:
            (staging_dir / partition).move_to(parent / partition / name)
    return bool(unpublished)


def write_parquet(df: DataFrame, target: Location, *partition_by: str) -> None:
    """Write a DataFrame to a new Parquet directory."""
    # Spark's default timestamp type (INT96) has no Parquet statistics, which prevents data skipping.
    with overridden(
        df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        df.write.partitionBy(*partition_by).parquet(target.path)


def write_csv(report: DataFrame, target: Location) -> None:
    """Write a report to a new CSV directory with a header row and UTC timestamps."""
    report.write.option("timeZone", "UTC").csv(
        target.path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
