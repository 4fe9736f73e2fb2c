"""Commands that move payments between the queue and the warehouse."""

from typing import Annotated, Literal

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyrail.cli.options import (
    ErrorTablePath,
    PaymentsPath,
    PollInterval,
    StateDir,
    WarehousePath,
    write_or_show,
)
from tallyrail.jobs.warehouse import get_latest_payments, merge_messages, replay_errors
from tallyrail.schemas import ERRORS, MESSAGES, PAYMENT_COLUMNS_TEXT
from tallyrail.sources.files import Location
from tallyrail.sources.inputs import read_parquet, stream_parquet
from tallyrail.sources.queues import (
    stream_kafka,
    stream_lines,
    with_payload,
    write_lines,
)
from tallyrail.sources.tables import (
    CurrentPayments,
    error_table,
    read_warehouse,
    warehouse_table,
)
from tallyrail.streaming import ingest as jobs
from tallyrail.streaming.counters import Counters
from tallyrail.streaming.file_load import load_payment_files

_SOURCES = {
    "parquet": lambda spark, path: stream_parquet(spark, path, MESSAGES),
    "lines": stream_lines,
    "kafka": stream_kafka,
}
_JOBS = {
    "validated": jobs.ingest_validated,
    "enriched": jobs.ingest_enriched,
    "dual": jobs.ingest_to_both,
    "rails": jobs.ingest_rails,
    "screen": jobs.screen_rails,
}
_TABLES = {"warehouse": warehouse_table, "errors": error_table}

QueueDir = Annotated[
    str, "folder that gets the payloads as lines, for 'ingest --carrier lines'"
]


def ingest(
    spark: SparkSession,
    job: Annotated[Literal[*_JOBS], "which messages to expect and what to write"],
    source: Annotated[
        str, "folder that receives message files, or host:port/topic for Kafka"
    ],
    state: StateDir,
    errors: ErrorTablePath,
    warehouse: Annotated[
        str | None, "warehouse table; all jobs but 'screen' need one"
    ] = None,
    store: Annotated[str | None, "cell store; 'dual' and 'rails' need one"] = None,
    carrier: Annotated[
        Literal[*_SOURCES], "how the source holds its messages"
    ] = "parquet",
    poll_seconds: PollInterval = None,
) -> None:
    """Stream queue messages into the warehouse and the cell store.

    'validated' stores flat payments unchanged, 'enriched' adds fields to their metadata, and
    'dual' also writes to the cell store. 'rails' normalizes ACH, WIRE and RTP messages and writes
    to both sinks; 'screen' only records the rail messages that fail normalization.
    """
    paths = jobs.IngestPaths(state, errors, warehouse, store)
    _JOBS[job](
        _SOURCES[carrier](spark, source), paths, poll_seconds
    ).query.awaitTermination()


def ingest_status(
    spark: SparkSession, state: Annotated[str, "an ingest job's state"]
) -> None:
    """Show the latest counters and window counts of a running or stopped ingest job."""
    write_or_show(Counters(spark, state).read().orderBy(F.desc("increment")))
    write_or_show(
        jobs.window_counts(spark, state).read().orderBy(F.desc("window_start"))
    )


def load_files(
    spark: SparkSession,
    source: Annotated[str, "folder that receives JSON-lines files of payments"],
    warehouse: WarehousePath,
    errors: ErrorTablePath,
    state: StateDir,
    columns: Annotated[
        str, "the files' columns as name:TYPE items"
    ] = PAYMENT_COLUMNS_TEXT,
    poll_seconds: PollInterval = None,
) -> None:
    """Append each payment file to the warehouse exactly once."""
    tables = warehouse_table(spark, warehouse), error_table(spark, errors)
    load_payment_files(
        source, *tables, state, columns, poll_seconds
    ).query.awaitTermination()


def merge(
    spark: SparkSession,
    messages: Annotated[str, "Parquet files of flat payment messages"],
    payments: Annotated[str, "the payments that a new current-state table starts from"],
    current: Annotated[str, "current-state table, created if missing"],
    errors: ErrorTablePath,
) -> None:
    """Merge payments and status updates into a table with one row per transaction."""
    table = CurrentPayments(spark, current)
    table.initialize(get_latest_payments(read_warehouse(spark, payments)))
    messages_df = read_parquet(spark, messages, MESSAGES)
    changes_df = merge_messages(messages_df, table, error_table(spark, errors))
    write_or_show(changes_df.groupBy("change_type").count())


def replay(
    spark: SparkSession,
    errors: Annotated[str, "error table whose payloads are tried again"],
    warehouse: WarehousePath,
    still_invalid: Annotated[
        str, "another error table, for the payloads that fail again"
    ],
) -> None:
    """Replay an error table to recover valid payments that are missing from the warehouse."""
    tables = warehouse_table(spark, warehouse), error_table(spark, still_invalid)
    outcomes_df = replay_errors(read_parquet(spark, errors, ERRORS), *tables)
    write_or_show(outcomes_df.groupBy("outcome").count())


def publish(spark: SparkSession, payments: PaymentsPath, queue: QueueDir) -> None:
    """Republish stored payments as queue messages. Rerunning with the same payments is a no-op."""
    write_lines(with_payload(read_warehouse(spark, payments)), queue)


def compact_table(
    spark: SparkSession,
    kind: Annotated[Literal[*_TABLES], "which kind of table it is"],
    table: Annotated[str, "the table, whose writers should be stopped"],
    output: Annotated[str, "new table that readers and writers are then pointed to"],
) -> None:
    """Compact a table of many small loads into a new table with one directory per day.

    An ingest job can resume on the new table, which skips micro-batches it already contains.
    """
    if not Location(spark, table).exists():
        raise FileNotFoundError(table)
    _TABLES[kind](spark, output).absorb(_TABLES[kind](spark, table))
