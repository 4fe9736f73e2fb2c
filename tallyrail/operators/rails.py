"""Normalize raw messages from each payment rail into the canonical payment schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.json_values import (
    as_amount,
    as_identifier,
    as_string,
    as_text,
    select_members,
)
from tallyrail.functions.logic import any_of, case_when
from tallyrail.functions.text import ascii_upper
from tallyrail.operators.parsing import (
    field_rejection,
    reject_unparsed,
    build_rejection,
    with_computed,
    with_json_fields,
)
from tallyrail.schemas import REQUIRED_PAYMENT_COLUMNS

DEFAULT_CURRENCY = "USD"
NORMALIZED_STATUS = "PROCESSED"


@dataclass(frozen=True)
class Rail:
    """Mapping from a rail's message keys to the canonical payment fields.

    ``sender`` and ``receiver`` are (bank key, account key) pairs. ``details`` maps each optional
    key to the default used when it is absent.
    """

    name: str
    id_key: str
    sender: tuple[str, str]
    receiver: tuple[str, str]
    details: Mapping[str, str | None]
    has_currency: bool = False

    @property
    def identifiers(self) -> list[str]:
        """The keys that must hold a string or an integer."""
        return [self.id_key, "customer_id", *self.sender, *self.receiver]


# Field mappings for the three supported rails.
ACH = Rail(
    "ACH",
    id_key="ach_transaction_id",
    sender=("sender_routing_number", "sender_account_number"),
    receiver=("receiver_routing_number", "receiver_account_number"),
    details={
        "sec_code": None,
        "memo": None,
        "company_entry_description": None,
        "customer_type": "INDIVIDUAL",
    },
)
WIRE = Rail(
    "WIRE",
    id_key="wire_id",
    sender=("sender_bank_code", "sender_account"),
    receiver=("receiver_bank_code", "receiver_account"),
    details={
        "correspondent_bank": None,
        "purpose_code": None,
        "instruction_code": None,
        "customer_type": "INDIVIDUAL",
    },
    has_currency=True,
)
RTP = Rail(
    "RTP",
    id_key="rtp_id",
    sender=("sender_bank_id", "sender_account"),
    receiver=("receiver_bank_id", "receiver_account"),
    details={
        "settlement_speed": "INSTANT",
        "purpose": None,
        "remittance_info": None,
        "customer_type": "INDIVIDUAL",
    },
)
RAILS = (ACH, WIRE, RTP)


def with_rail_name(messages: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse payload ``keys`` into ``members`` and add an uppercased, untrimmed ``payment_type``."""
    parsed = with_json_fields(messages, "payload", ["payment_type", *keys])
    return parsed.withColumn(
        "payment_type", ascii_upper(as_string(F.col("members.payment_type")))
    )


def normalize(messages: DataFrame, rails: Sequence[Rail] = RAILS) -> DataFrame:
    """Add the eleven payment columns, the rail's optional ``details`` and a ``rejection``.

    Rail payloads have no timestamp, so ``payment_ts`` is the message's publish time. Rejections are
    of type ``parse``, ``unknown_type`` or ``invalid_fields``.
    """
    keys = [key for rail in rails for key in (*rail.identifiers, *rail.details)]
    raw_fields = case_when(
        F.col("payment_type"), {rail.name: _extract_rail_fields(rail) for rail in rails}
    )
    df = with_rail_name(messages, ["amount", "currency", *keys]).withColumn(
        "_parts", raw_fields
    )
    df = with_computed(df, "_read", _parse_rail_fields(F.col("_parts")))
    df = df.withColumn("_ids", F.map_values("_read.ids")).withColumns(
        {
            "transaction_id": F.expr("_ids[0]"),
            "customer_id": F.expr("_ids[1]"),
            "sender_account": F.expr("concat(_ids[2], ':', _ids[3])"),
            "receiver_account": F.expr("concat(_ids[4], ':', _ids[5])"),
            "amount": F.col("_read.amount"),
            "currency": F.col("_read.currency"),
            "payment_ts": F.col("publish_time"),
            "status": F.lit(NORMALIZED_STATUS),
            "error_message": F.lit(None).cast("string"),
            "details": F.col("_read.details"),
            "metadata": F.to_json("_read.details"),
        }
    )
    invalid_fields_rejection = field_rejection(
        "invalid_fields",
        F.expr("map_keys(map_filter(_read.ids, (key, id) -> id IS NULL))"),
        *(F.when(F.isnull(name), name) for name in ("amount", "currency")),
    )
    unknown_type_message = (
        f"payment_type is none of {', '.join(rail.name for rail in rails)}"
    )
    rejection = F.coalesce(
        reject_unparsed(),
        F.when(F.isnull("_ids"), build_rejection("unknown_type", unknown_type_message)),
        F.when(
            any_of(map(F.isnull, REQUIRED_PAYMENT_COLUMNS)), invalid_fields_rejection
        ),
    )
    return df.withColumn("rejection", rejection).drop(
        "members", "_parts", "_read", "_ids"
    )


def _extract_rail_fields(rail: Rail) -> Column:
    """Extract a rail's fields into a common struct so all rails share the same conversion logic."""
    members = F.col("members")
    currency = members["currency"] if rail.has_currency else F.lit(None).cast("variant")
    return F.struct(
        select_members(members, rail.identifiers).alias("ids"),
        select_members(members, rail.details, defaults=rail.details).alias("details"),
        members["amount"].alias("amount"),
        F.coalesce(currency, F.lit(DEFAULT_CURRENCY).cast("variant")).alias("currency"),
    )


def _parse_rail_fields(raw_fields: Column) -> Column:
    payload = F.col("payload")
    return F.struct(
        F.transform_values(raw_fields["ids"], partial(as_identifier, payload)).alias(
            "ids"
        ),
        F.transform_values(raw_fields["details"], partial(as_text, payload)).alias(
            "details"
        ),
        as_amount(raw_fields["amount"]).alias("amount"),
        as_string(raw_fields["currency"]).alias("currency"),
    )
