"""Read queue messages from external sources and serialize payments as messages.

All jobs consume messages with the :data:`tallyrail.schemas.MESSAGES` schema. A redelivery
duplicates the entire row, including ``message_id`` and ``publish_time``. Sources that never
redeliver leave the ID null, and the job's ledger assigns one to each row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrail.functions.json_values import KEEP_NULLS
from tallyrail.functions.times import to_message_time_string
from tallyrail.schemas import MESSAGES, PAYMENT_COLUMNS
from tallyrail.sources.files import Location, publish_atomically
from tallyrail.sources.inputs import file_stream
from tallyrail.sources.tables import fingerprint

MICRO_BATCH_MESSAGES_PER_CORE = 1_000_000
_OFFSET_BITS = 48


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert records from a single Kafka topic, read with ``includeHeaders``, to messages."""
    attributes = F.transform(
        "headers",
        lambda header: F.struct(
            header["key"].alias("attr_name"),
            header["value"].cast("string").alias("attr_value"),
        ),
    )
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records.select(
        message_id.alias("message_id"),
        F.col("timestamp").alias("publish_time"),
        F.col("key").cast("string").alias("ordering_key"),
        attributes.alias("message_attributes"),
        F.coalesce(F.col("value").cast("string"), F.lit("")).alias("payload"),
    )


def stream_kafka(spark: SparkSession, address: str) -> DataFrame:
    """Stream messages from ``host:port/topic``. Needs Spark's Kafka connector on the classpath."""
    servers, _, topic = address.partition("/")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "includeHeaders": "true",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": spark.sparkContext.defaultParallelism
        * MICRO_BATCH_MESSAGES_PER_CORE,
    }
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from a directory of text files with one payload per line.

    The publish time is the file's modification time. Each line is a separate message, and
    identical lines are not deduplicated.
    """
    lines = file_stream(spark, max_files).text(folder, recursiveFileLookup=True)
    return lines.select(
        F.lit(None).cast("long").alias("message_id"),
        F.col("_metadata.file_modification_time").alias("publish_time"),
        F.lit(None).cast("string").alias("ordering_key"),
        F.lit(None)
        .cast(MESSAGES["message_attributes"].dataType)
        .alias("message_attributes"),
        F.col("value").alias("payload"),
    )


def with_payload(payments: DataFrame) -> DataFrame:
    """Add each payment's single-line JSON ``payload`` and the ``timestamp_text`` it contains."""
    fields = [
        F.col("timestamp_text").alias("timestamp") if name == "payment_ts" else name
        for name in PAYMENT_COLUMNS
    ]
    return payments.withColumn(
        "timestamp_text", to_message_time_string(F.col("payment_ts"))
    ).withColumn("payload", F.to_json(F.struct(*fields), KEEP_NULLS))


def write_lines(messages: DataFrame, folder: str) -> bool:
    """Append payloads as UTF-8 lines to a directory that :func:`stream_lines` can read.

    They are written as a single load, named by its content fingerprint. Return True if the load
    was written, or False if it already existed.
    """
    lines = messages.select("payload")
    queue_dir = Location(messages.sparkSession, folder)
    load_name = f"load={fingerprint(lines).name}"
    return publish_atomically(
        queue_dir, load_name, lambda staging_dir: lines.write.text(staging_dir.path)
    )
