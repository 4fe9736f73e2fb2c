"""Validate rail messages against the registered schema for their payment type.

Some field names in the registry differ from those in the rails' own messages, so a message can pass
schema validation and still fail normalization, or vice versa.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import is_float, is_string, select_members
from tallyrail.functions.logic import case_when
from tallyrail.operators.rails import with_rail_name


class MessageSchema(NamedTuple):
    """Required strings, optional strings, and required numbers with a fraction or exponent."""

    required: tuple[str, ...]
    optional: tuple[str, ...]
    floats: tuple[str, ...] = ("amount",)


# Registered schemas by payment type.
REGISTRY = {
    "ACH": MessageSchema(
        required=(
            "ach_transaction_id",
            "receiver_account_number",
            "receiver_routing_number",
            "sender_account_number",
            "sender_routing_number",
        ),
        optional=("memo", "sec_code", "company_entry_description"),
    ),
    "WIRE": MessageSchema(
        required=(
            "wire_id",
            "currency",
            "beneficiary_account",
            "beneficiary_bank_code",
            "originator_account",
            "originator_bank_code",
        ),
        optional=("correspondent_bank_code", "purpose_of_payment", "charges_details"),
    ),
    "RTP": MessageSchema(
        required=(
            "rtp_id",
            "currency",
            "creditor_account",
            "debtor_account",
            "settlement_date",
        ),
        optional=("purpose_code", "remittance_information", "end_to_end_id"),
    ),
}


def check_against_registry(
    messages: DataFrame, registry: Mapping[str, MessageSchema] = REGISTRY
) -> DataFrame:
    """Validate messages, adding ``schema_name``, ``is_valid`` and a sorted ``bad_fields`` array.

    Optional fields may be absent but not null. Messages without a registered schema are invalid,
    and their ``schema_name`` and ``bad_fields`` are null.
    """
    members = F.col("members")
    fields = F.col("_fields")
    payload = F.col("payload")
    fields_by_schema = {
        name: F.struct(
            *(
                select_members(members, keys).alias(category)
                for category, keys in schema._asdict().items()
            )
        )
        for name, schema in registry.items()
    }
    failure_predicates = {
        "required": lambda key, value: ~is_string(value),
        "optional": lambda key, value: value.isNotNull() & ~is_string(value),
        "floats": lambda key, value: ~is_float(payload, key, value),
    }
    bad_fields = (
        F.map_keys(F.map_filter(fields[category], predicate))
        for category, predicate in failure_predicates.items()
    )
    all_keys = [key for schema in registry.values() for keys in schema for key in keys]
    return (
        with_rail_name(messages, all_keys)
        .withColumn("_fields", case_when(F.col("payment_type"), fields_by_schema))
        .withColumn("bad_fields", F.sort_array(F.concat(*bad_fields)))
        .select(
            *messages.columns,
            F.when(fields.isNotNull(), F.col("payment_type")).alias("schema_name"),
            F.array_size("bad_fields").eqNullSafe(0).alias("is_valid"),
            "bad_fields",
        )
    )
