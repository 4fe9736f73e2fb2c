"""Export payments as JSON Lines files and load those files into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import KEEP_NULLS
from tallyrail.operators.parsing import (
    filter_accepted,
    to_dead_letters,
    reject_fields,
    build_rejection,
)
from tallyrail.schemas import (
    PAYMENT_COLUMNS,
    PAYMENT_COLUMNS_TEXT,
    PAYMENTS,
    REQUIRED_PAYMENT_COLUMNS,
    schema_from_text,
)
from tallyrail.session import cached, run_concurrently
from tallyrail.sources.inputs import file_stream
from tallyrail.sources.tables import Table, check_schema
from tallyrail.streaming.runner import MicroBatch, RunningJob, start_micro_batches

_WRITE_OPTIONS = {
    **KEEP_NULLS,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def export_payments(payments: DataFrame, folder: str) -> None:
    """Append payments to ``folder`` as JSON Lines, preserving nulls and microsecond precision."""
    payments.select(*PAYMENT_COLUMNS).write.mode("append").options(
        **_WRITE_OPTIONS
    ).json(folder)


def load_payment_files(
    source_path: str,
    warehouse: Table,
    dead_letter_table: Table,
    folder: str,
    schema_text: str = PAYMENT_COLUMNS_TEXT,
    poll_seconds: float | None = None,
) -> RunningJob:
    """Append each file in ``source_path`` to the warehouse exactly once, even across reruns.

    ``schema_text`` declares the file schema as ``name:TYPE`` entries. Lines that don't match the
    schema, or that have a null in a required column, go to ``dead_letter_table``.
    """
    spark = warehouse.spark
    schema = schema_from_text(schema_text)
    check_schema(schema, PAYMENTS, source_path)
    source_df = (
        file_stream(spark)
        .schema(schema.add("unreadable", "string"))
        .options(timeZone="UTC", columnNameOfCorruptRecord="unreadable")
        .json(source_path)
    )
    rejection = F.coalesce(
        F.when(
            F.isnotnull("unreadable"),
            build_rejection("parse", "line doesn't fit the columns"),
        ),
        reject_fields(
            "validation", {name: F.isnull(name) for name in REQUIRED_PAYMENT_COLUMNS}
        ),
    )
    raw_data = F.coalesce(
        "unreadable", F.to_json(F.struct(*PAYMENT_COLUMNS), _WRITE_OPTIONS)
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(batch_df.withColumn("rejection", rejection)) as validated_df:
            errors_df = to_dead_letters(validated_df, raw_data, F.current_timestamp())
            run_concurrently(
                spark,
                lambda: warehouse.append(filter_accepted(validated_df), batch.load),
                lambda: dead_letter_table.append(errors_df, batch.load),
            )

    return RunningJob(
        start_micro_batches(source_df, folder, process_batch, poll_seconds),
        warehouse.read,
    )
