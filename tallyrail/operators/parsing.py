"""Parse JSON payloads once and split the results into accepted and rejected rows.

Every validation in this library preserves all input rows and adds a ``rejection`` column, which is
null for accepted rows and otherwise holds an ``error_type`` and an ``error_message``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import parse_object, set_members
from tallyrail.functions.logic import any_of
from tallyrail.functions.times import offset_time_text

JOB_VERSION = "1.0"

# Spark's parser can't distinguish malformed JSON from JSON that exceeds the limits in docs/data.md.
UNPARSABLE_MESSAGE = "payload is not one valid JSON object within the parser's limits of depth and length"


def with_json_fields(
    df: DataFrame,
    json_col: str,
    keys: Iterable[str] | None = None,
    name: str = "members",
) -> DataFrame:
    """Add a column of top-level JSON fields, or null if ``json_col`` is not a JSON object.

    Pass ``keys`` if they are known. For duplicate keys the last value wins. This requires
    ``spark.sql.variant.allowDuplicateKeys``, which this function enables on the session.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_computed(df, name, parse_object(F.col(json_col), keys))


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Catalyst inlines a regular column's expression into every filter that uses it and pushes those
    filters below aggregates, where there are more rows. Using a generator prevents this.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def build_rejection(error_type: str, error_message: Column | str) -> Column:
    """Build the struct for the ``rejection`` column."""
    return F.struct(
        F.lit(error_type).alias("error_type"),
        F.lit(error_message).alias("error_message"),
    )


def reject_fields(error_type: str, failure_conditions: Mapping[str, Column]) -> Column:
    """Build a rejection listing the fields whose failure condition is true, or null if none is."""
    invalid_fields = (
        F.when(condition, name) for name, condition in failure_conditions.items()
    )
    return F.when(
        any_of(failure_conditions.values()),
        field_rejection(error_type, *invalid_fields),
    )


def field_rejection(error_type: str, *field_names: Column) -> Column:
    """Build a rejection listing field names from string or array columns, skipping nulls."""
    message = F.concat(F.lit("missing or invalid: "), F.concat_ws(", ", *field_names))
    return build_rejection(error_type, message)


def reject_unparsed() -> Column:
    """Return a parse rejection where ``members`` is null, and null otherwise."""
    return F.when(F.isnull("members"), build_rejection("parse", UNPARSABLE_MESSAGE))


def validate_json(messages: DataFrame) -> DataFrame:
    """Add a ``rejection`` column flagging payloads that are not a single JSON object."""
    parsed = with_json_fields(messages, "payload", keys=[])
    return parsed.withColumn("rejection", reject_unparsed()).drop("members")


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``rejection`` column."""
    return validated.filter("rejection IS NULL").drop("rejection")


def to_dead_letters(
    validated: DataFrame, raw_data: Column | None = None, time: Column | None = None
) -> DataFrame:
    """Map rejected rows to the error table schema, using payload and publish time by default."""
    return validated.filter("rejection IS NOT NULL").select(
        *(["message_id"] if "message_id" in validated.columns else []),
        "rejection.*",
        (F.col("payload") if raw_data is None else raw_data).alias("raw_data"),
        (F.col("publish_time") if time is None else time).alias("error_ts"),
    )


def deduplicate_messages(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct messages, including ``extra_cols``. Duplicates are combined map-side."""
    return messages.select(
        "message_id", "publish_time", "payload", *extra_cols
    ).distinct()


def add_processing_metadata(
    messages: DataFrame, job_version: str = JOB_VERSION
) -> DataFrame:
    """Parse messages and add the processing timestamp and job version to each JSON document."""
    attributes = F.col("message_attributes")
    members = F.col("members")
    producers = F.filter(
        attributes, lambda attribute: attribute["attr_name"] == "producer"
    )
    metadata = {
        "processing_timestamp": offset_time_text(F.col("publish_time")),
        "job_version": F.lit(job_version),
    }
    return with_json_fields(messages, "payload").select(
        *messages.columns,
        F.sort_array(F.map_keys(members)).alias("field_names"),
        F.get(producers, 0)["attr_value"].alias("producer"),
        F.coalesce(F.array_size(attributes), F.lit(0)).alias("attribute_count"),
        F.col("publish_time").alias("processing_timestamp"),
        metadata["job_version"].alias("job_version"),
        set_members(F.col("payload"), members, metadata).alias("document"),
        reject_unparsed().alias("rejection"),
    )
