"""Pure-Python reference implementation of the parsing rules, applied one message at a time."""

import json
import re
from dataclasses import dataclass
from datetime import datetime

TEXT_FIELDS = (
    "transaction_id",
    "payment_type",
    "customer_id",
    "currency",
    "sender_account",
    "receiver_account",
    "status",
)


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its source text."""

    text: str

    @property
    def is_integer(self):
        return re.fullmatch("-?[0-9]+", self.text) is not None


def parse_json_object(text):
    """Parse ``text`` as a JSON object, returning None if it is malformed or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, JsonNumber):
        return value.text
    if isinstance(value, list):
        return f"[{','.join(map(compact, value))}]"
    if isinstance(value, dict):
        members = (f"{compact(key)}:{compact(item)}" for key, item in value.items())
        return "{" + ",".join(members) + "}"
    return json.dumps(value, ensure_ascii=False)


def text_of(value):
    return value if value is None or isinstance(value, str) else compact(value)


def parse_amount(value):
    if isinstance(value, JsonNumber):
        return float(value.text)
    is_decimal = isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    return float(value) if is_decimal else None


def parse_time(value, lenient=False):
    pattern = (
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?"
        if lenient
        else r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    )
    if not (isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", value)))
    except ValueError:
        return None


def flat_payment(payload, lenient=False):
    """Return a payment's fields plus parsed ``number`` and ``payment_ts``, or None if invalid."""
    fields = parse_json_object(payload) or {}
    amount = parse_amount(fields.get("amount"))
    payment_ts = parse_time(fields.get("timestamp"), lenient)
    has_text_fields = all(isinstance(fields.get(key), str) for key in TEXT_FIELDS)
    if has_text_fields and amount is not None and payment_ts:
        return {**fields, "number": amount, "payment_ts": payment_ts}
    return None


def rail_payment(payload, rails):
    """Return a rail message's canonical fields, or its error type if it is invalid."""
    fields = parse_json_object(payload)
    if fields is None:
        return "parse"
    rail_name = fields.get("payment_type")
    is_ascii = isinstance(rail_name, str) and rail_name.isascii()
    rail = next(
        (rail for rail in rails if is_ascii and rail.name == rail_name.upper()), None
    )
    if rail is None:
        return "unknown_type"
    ids = [fields.get(key) for key in rail.identifiers]
    amount = parse_amount(fields.get("amount"))
    currency = fields.get("currency", "USD") if rail.name == "WIRE" else "USD"
    has_valid_ids = all(
        x.is_integer if type(x) is JsonNumber else type(x) is str for x in ids
    )
    if not has_valid_ids or amount is None or not isinstance(currency, str):
        return "invalid_fields"
    ids = list(map(text_of, ids))
    return {
        "transaction_id": ids[0],
        "payment_type": rail.name,
        "customer_id": ids[1],
        "amount": amount,
        "currency": currency,
        "sender_account": ":".join(ids[2:4]),
        "receiver_account": ":".join(ids[4:]),
        "details": {
            key: text_of(fields.get(key, default))
            for key, default in rail.details.items()
        },
    }
