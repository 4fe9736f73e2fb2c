"""Append-only Parquet tables with idempotent loads.

A table is a directory of ``load=<name>`` subdirectories, which any Parquet reader treats as
partitions. Each load is committed atomically, and appending under an existing load name is a no-op.
"""

import json
from collections.abc import Iterable
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tallyrail.functions.text import text_array
from tallyrail.functions.times import utc_date
from tallyrail.operators.partitioning import repartition_for_write
from tallyrail.schemas import ERRORS, PAYMENTS
from tallyrail.sources.files import Location, publish_atomically, write_parquet
from tallyrail.sources.inputs import file_stream, read_parquet, stream_parquet

_SCHEMA_FILE = "_schema.json"
_DAYS_FILE = "_days.json"
_ABSORBED_FILE = "_absorbed.json"
_LOAD_PREFIX = "load="
_COMPACTED_LOAD = "compacted"


class SchemaMismatchError(ValueError):
    """An existing table's column names or types differ from the declared schema."""


class Fingerprint(NamedTuple):
    """A dataset's row count and a load name derived from its content."""

    rows: int
    name: str


def row_hash() -> Column:
    """Return a hash of all columns in a row."""
    row_struct = F.struct("*")
    # xxhash64 skips nulls, so also hash the JSON form to capture which fields are null.
    return F.xxhash64(row_struct, F.to_json(row_struct, {"timeZone": "UTC"}))


def fingerprint(
    df: DataFrame, count_expr: Column | None = None, hash_column: str | None = None
) -> Fingerprint:
    """Compute an order-independent fingerprint, so identical extracts get the same load name.

    ``count_expr`` overrides the row count aggregate when only some rows should be counted.
    ``hash_column`` names a column holding the :func:`row_hash` from before the rows were modified.
    """
    hashes = (F.col(hash_column) if hash_column else row_hash()).cast("decimal(28,0)")
    count, hash_sum = df.agg(
        F.count("*") if count_expr is None else count_expr, F.sum(hashes)
    ).first()
    return Fingerprint(count, f"rows{count}-{int(hash_sum or 0) % 2**64:016x}")


def check_schema(
    actual_schema: StructType, expected_schema: StructType, path: str
) -> None:
    """Raise :class:`SchemaMismatchError` if column names or types differ, ignoring order."""
    actual, expected = (
        {field.simpleString() for field in schema}
        for schema in (actual_schema, expected_schema)
    )
    if actual != expected:
        raise SchemaMismatchError(
            f"{path}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )


class Table:
    """A table with a declared schema. The constructor creates it or validates the existing one.

    ``day_column`` and ``time_column`` partition each load by the UTC date of a timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        day_column: str | None = None,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.day_column = day_column
        self.time_column = time_column
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        partition_fields = [StructField(day_column, DateType())] if day_column else []
        self.schema = StructType([*declared_schema, *partition_fields])
        self._create_or_check()

    def _create_or_check(self) -> None:
        schema_file = self.folder / _SCHEMA_FILE
        if schema_file.exists():
            self._check(StructType.fromJson(json.loads(schema_file.read_text())))
        elif self.folder.is_file() or self.folder.names():
            self._check(self.spark.read.parquet(self.folder.path).schema)
            raise FileExistsError(
                f"{self.folder.path} holds files that were not written as loads"
            )
        else:
            schema_file.create_text(self.schema.json())

    def _check(self, actual_schema: StructType) -> None:
        check_schema(actual_schema, self.schema, self.folder.path)

    def loads(self) -> list[str]:
        """Return the table's load names in sorted order."""
        return [name.removeprefix(_LOAD_PREFIX) for name in self.folder.names()]

    def append(self, df: DataFrame, load: str) -> bool:
        """Append the declared columns of ``df`` as one load. Return whether the load was new."""
        if load in self._absorbed_loads:
            return False
        return publish_atomically(
            self.folder,
            _LOAD_PREFIX + load,
            lambda staging_dir: self._write(df, staging_dir),
        )

    def absorb(self, source: "Table") -> None:
        """Compact all rows of ``source`` into this new table as one load, partitioned by day.

        A stream creates a directory per micro-batch, which readers have to list. The compacted
        table omits those directories but records their load names, so replays are still ignored.
        """
        loads = source.loads()
        compacted_partition = _LOAD_PREFIX + _COMPACTED_LOAD
        all_loads = source._absorbed_loads | set(loads)
        if self.loads() and all_loads != self._absorbed_loads:
            raise FileExistsError(f"{self.folder.path} already holds other rows")

        def write_load(staging_dir: Location) -> None:
            self._write(source._scan(loads), staging_dir)
            (staging_dir / _ABSORBED_FILE).create_text(json.dumps(sorted(all_loads)))

        if loads:
            publish_atomically(self.folder, compacted_partition, write_load)
            self._absorbed_loads = all_loads

    @cached_property
    def _absorbed_loads(self) -> set[str]:
        manifest = self.folder / (_LOAD_PREFIX + _COMPACTED_LOAD) / _ABSORBED_FILE
        return set(json.loads(manifest.read_text())) if manifest.exists() else set()

    def _write(self, df: DataFrame, target: Location) -> None:
        partition_columns = [self.day_column] if self.day_column else []
        if partition_columns:
            df = df.withColumn(self.day_column, utc_date(F.col(self.time_column)))
        df = df.selectExpr(*self.schema.names)
        self._check(df.schema)
        write_parquet(
            repartition_for_write(df, *partition_columns), target, *partition_columns
        )

    def _scan(self, loads: Iterable[str] = ()) -> DataFrame:
        """Read the given loads (all by default), including the ``load`` partition column."""
        schema = StructType([*self.schema]).add("load", "string")
        base_path = self.folder.path
        paths = [f"{base_path}/{_LOAD_PREFIX}{load}" for load in loads] or [base_path]
        return (
            self.spark.read.schema(schema).option("basePath", base_path).parquet(*paths)
        )

    def read(self) -> DataFrame:
        """Read all rows from all loads."""
        return self._scan().selectExpr(*self.schema.names)


class LineageTable(Table):
    """A table that records the ID of each row's source queue message, if any."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, *partitioning: str
    ):
        lineage_schema = StructType([StructField("message_id", LongType()), *schema])
        super().__init__(spark, path, lineage_schema, *partitioning)

    def append(self, df: DataFrame, load: str) -> bool:
        if "message_id" not in df.columns:
            df = df.withColumn("message_id", F.lit(None).cast("long"))
        return super().append(df, load)


def warehouse_table(spark: SparkSession, path: str) -> Table:
    """Open the payments warehouse: the eleven payment columns, partitioned by ``payment_date``."""
    return LineageTable(spark, path, PAYMENTS, "payment_date", "payment_ts")


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Read payments from a warehouse table or plain Parquet files, without creating a table."""
    if (Location(spark, path) / _SCHEMA_FILE).exists():
        return warehouse_table(spark, path).read()
    return read_parquet(spark, path, PAYMENTS)


def stream_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_warehouse`, but return a stream that also picks up future loads."""
    if (Location(spark, path) / _SCHEMA_FILE).exists():
        folder = warehouse_table(spark, path).folder
        return (
            file_stream(spark)
            .schema(PAYMENTS)
            .parquet(folder.path, recursiveFileLookup=True)
        )
    return stream_parquet(spark, path, PAYMENTS)


def error_table(spark: SparkSession, path: str) -> Table:
    """Open the dead-letter table: rejected records with their error, raw text and timestamp."""
    return LineageTable(spark, path, ERRORS)


class CurrentPayments(Table):
    """A date-partitioned payments table in which later loads replace entire partitions.

    A merge rewrites only the affected dates, and reads remain a plain partition-pruned scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, PAYMENTS, "payment_date", "payment_ts")

    def initialize(self, df: DataFrame) -> bool:
        """Write the initial load unless it already exists. Return whether it was written."""
        return self.append(df, self._load_name(0))

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Atomically replace the given date partitions with ``df``."""
        load = self._load_name(len(self.loads()))
        load_by_day = {
            **self._replaced_days(),
            **{day.isoformat(): load for day in days},
        }

        def write_load(staging_dir: Location) -> None:
            self._write(df, staging_dir)
            (staging_dir / _DAYS_FILE).create_text(json.dumps(load_by_day))

        publish_atomically(self.folder, _LOAD_PREFIX + load, write_load)

    def read(self) -> DataFrame:
        """Read each date partition from the latest load that wrote it."""
        load_by_day = self._replaced_days()
        load_map = F.map_from_arrays(
            text_array(load_by_day), text_array(load_by_day.values())
        )
        latest_load = F.coalesce(load_map[self._day_text()], F.lit(self._load_name(0)))
        return (
            self._scan()
            .filter(F.col("load") == latest_load)
            .selectExpr(*self.schema.names)
        )

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the given date partitions, pruning the rest."""
        requested_days = text_array(day.isoformat() for day in days)
        return self.read().filter(F.array_contains(requested_days, self._day_text()))

    def _replaced_days(self) -> dict[str, str]:
        """Map each date replaced since the initial load to the load that now holds it."""
        later_loads = self.loads()[1:]
        if not later_loads:
            return {}
        return json.loads(
            (self.folder / (_LOAD_PREFIX + later_loads[-1]) / _DAYS_FILE).read_text()
        )

    def _day_text(self) -> Column:
        return F.col(self.day_column).cast("string")

    @staticmethod
    def _load_name(version: int) -> str:
        return f"version{version:08d}"
