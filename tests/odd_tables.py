"""Small edge-case tables with many nulls, ties, duplicates, boundary values and malformed strings.

All data is synthetic and deliberately corrupted. Values are sampled from short lists with a fixed
seed.
"""

import json
import random
from datetime import datetime, timedelta

from tallyrail.functions.times import epoch_micros
from tests.builders import (
    at,
    make_cell,
    flat_fields,
    make_message,
    make_payment,
    rail_fields,
    make_record,
)

NOW = datetime(2024, 4, 1)
CUSTOMERS = (
    "CU1001",
    "CU1001",
    "CU1001",
    "CU10012",
    "cu1001",
    "CU10020",
    "",
    "Zoë",
    "CU.*",
)
TYPES = ("ACH", "ACH", "WIRE", "ach", "RTP", "")
STATUSES = (
    "COMPLETED",
    "FAILED",
    "PENDING",
    "failed",
    "FRAUD_SUSPECT",
    "FLAGGED_FOR_REVIEW",
)
AMOUNTS = (0.0, -5.5, 0.0001, 19.99, 99.99, 100.0, 1000.0, 12_500_000.0, 1e16)
AMOUNT_TEXTS = (
    "0",
    "10",
    "10.01",
    "-3",
    "9.5",
    "9999.5",
    "10000",
    "50000.00",
    "1e5",
    "",
    "7\n",
)
KEY_TIMES = (
    "2024-03-01T00:00:00",
    "2024-03-24T00:00:00",
    "2024-03-31T23:59:59",
    "2024-02-29T12:00:00",
    "2024-04-01T00:00:00",
    "2024-02-30T00:00:00",
    "2024-03-24",
    "2024-03",
    "soon",
)
IDS = tuple(f"{prefix}{number}" for prefix in "afé" for number in (1, 2, 10))
JSON_VALUES = (
    None,
    "",
    "12.50",
    "1e3",
    " 7",
    7,
    -2,
    0.5,
    True,
    ["é", 1],
    {"amount": "x"},
    "😀😀😀😀",
)
MALFORMED_JSON = (
    "",
    " ",
    "null",
    "[]",
    '"text"',
    "{}",
    '{"amount": 1',
    "{}{}",
    "{'a': 1}",
)
NOTES = (None, "", 'said "no"\nthen\tleft \\', "日本語 😀")


def generate_edge_case_tables(seed=7):
    """Return generated rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count, **columns):
        return [
            {
                name: index if pool is None else choice(pool)
                for name, pool in columns.items()
            }
            for index in range(count)
        ]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    timestamps = [
        at(seconds)
        for seconds in (0, 4.999999, 5, 10, 29.5, 30, 60, 90, 119, 120, 150, 1950)
    ]
    timestamps += [at(-days * 86_400 + 120) for days in (1, 7, 31, 31.5)]
    join_keys = (None, 1, 1, 1, 2, 3, 5, 99)
    names = (None, "", " ", "\u00a0Ada  Byrne\u2003\n", "ÉVA@Example.test ", "x\u200b")
    return {
        "payments": with_duplicates(
            [_random_payment(rng, timestamps) for _ in range(250)]
        ),
        "payment_messages": with_duplicates(
            [
                make_message(
                    i,
                    _random_payload(rng, _random_flat_fields(rng, timestamps)),
                    choice(timestamps),
                )
                for i in range(300)
            ]
        ),
        "rail_messages": with_duplicates(
            [
                make_message(
                    i,
                    _random_payload(rng, _random_rail_fields(rng)),
                    choice(timestamps),
                )
                for i in range(400)
            ]
        ),
        "payment_errors": generate_rows(
            150,
            error_type=("parse", "write", "Parse"),
            error_message=("late", "Late", ""),
            raw_data=[
                _random_payload(rng, _random_flat_fields(rng, timestamps))
                for _ in range(80)
            ],
            error_ts=[*timestamps, at(9 * 86_400)],
        ),
        "payment_records": [_random_record(rng, index) for index in range(120)],
        "payment_cells": _random_cells(rng),
        "lookup_requests": generate_rows(
            900,
            request_id=None,
            query_type="by_customer by_date by_transaction by_id by_id_date batch BY_ID".split()
            + [None],
            customer_id=(*CUSTOMERS, None),
            transaction_types=(None, [], [None], ["ACH", "ACH"], ["WIRE", None, ""]),
            start_date=(*KEY_TIMES[:4] * 4, *KEY_TIMES, None, "2024-03-01T24:00:00"),
            end_date=(*KEY_TIMES[1:5] * 4, *KEY_TIMES, None, "2024-03-31T23:59:59\n"),
            transaction_ids=(None, [], [None], ["a1", "a1", "a", None], list(IDS)),
        ),
        "query_log": with_duplicates(
            generate_rows(
                900,
                run_id=None,
                batch_id=range(200),
                query_type=("scan", "scan", "scan", "Scan", "point"),
                layout=(None, "by_id", "by_date"),
                start_time=timestamps,
                execution_time_ms=(
                    None,
                    0.0,
                    1.5,
                    1.5,
                    *(rng.expovariate(0.01) for _ in IDS * 5),
                ),
                row_count=(None, 0, 12),
                status=("success", "success", "success", "SUCCESS", "failed", None),
            )
            + [{"run_id": -1, "batch_id": -1, "query_type": "never", "start_time": NOW}]
        ),
        "filter_runs": generate_rows(
            40,
            run_id=None,
            layout=("by_id", "BY_ID", "by_date"),
            filter_type=("key", "value", "time", "column"),
            test_case=("first", "second"),
            matched_rows=(None, 0, 5, 5, 3),
            error_text=(None, "", "timeout"),
        ),
        "customer_profiles": generate_rows(
            80,
            profile_id=None,
            customer_id=(*CUSTOMERS[:5], None),
            full_name=names,
            age=(
                None,
                "41",
                "+41",
                "041",
                " 7\u00a0",
                "41.0",
                "0",
                "-3",
                "٤١",
                "9" * 20,
                "",
            ),
            email=names,
        ),
        "customer": generate_rows(5, c_custkey=None, c_name=(None, "Unknown", "Ada")),
        "orders": generate_rows(90, o_orderkey=None, o_custkey=join_keys),
        "part": generate_rows(
            4, p_partkey=None, p_brand=(None, "Acme"), p_type=(None, "BOLT")
        ),
        "lineitem": generate_rows(
            90,
            l_orderkey=range(-1, 9),
            l_linenumber=(None, -4, 0, 1, 2, 6),
            l_partkey=join_keys,
            l_quantity=(None, 2.5),
        ),
        "events": generate_rows(
            90,
            event_id=range(60),
            ts=(*timestamps, None, datetime(1969, 12, 31, 23, 59, 45)),
            user_id=join_keys,
            event_type=(None, "view", "View", "view ", "buy"),
            value=(None, 0.1, -7.0),
        ),
        "documents": generate_rows(
            20, doc_id=None, text=(*names, *NOTES, "To be, or\u2028not TO\u0085be")
        ),
    }


def _random_metadata(rng):
    fields = {
        "channel": "web",
        "region": "north",
        "processing_time": 1.25,
        "retry_count": 2,
    }
    return rng.choice(
        (None, json.dumps(fields), *(_random_payload(rng, fields) for _ in range(4)))
    )


def _random_payment(rng, timestamps):
    accounts = [
        f"{bank}{number}" for bank in ("AAA", "ÅÅÅ", "A") for number in range(40)
    ]
    return make_payment(
        f"T{rng.randrange(60)}",
        payment_type=rng.choice(TYPES),
        customer_id=rng.choice(CUSTOMERS),
        amount=rng.choice(AMOUNTS),
        currency=rng.choice(("USD", "usd", "")),
        sender_account=rng.choice(accounts),
        receiver_account=rng.choice(accounts),
        payment_ts=rng.choice(timestamps),
        status=rng.choice(STATUSES),
        error_message=rng.choice(NOTES),
        metadata=_random_metadata(rng),
    )


def _random_flat_fields(rng, timestamps):
    fields = flat_fields(
        **{
            **_random_payment(rng, timestamps),
            "transaction_id": f"T{rng.randrange(40, 90)}",
        }
    )
    timestamp = fields["timestamp"]
    variants = (
        timestamp.replace(" ", "T") + "Z",
        "2024-02-30 10:00:00",
        timestamp + ".5",
        timestamp[:16],
    )
    return {**fields, "timestamp": rng.choice((timestamp,) * 12 + variants)}


def _random_rail_fields(rng):
    rail = rng.choice(("ACH", "WIRE", "RTP"))
    payment_type = rng.choice((rail,) * 8 + (rail.lower(), f" {rail}", "wıre", "CARD"))
    return rail_fields(
        rail,
        payment_type=payment_type,
        amount=rng.choice((*AMOUNTS, 100, "12.50", "much")),
    )


def _random_payload(rng, fields):
    """Serialize fields to JSON, usually dropping or replacing one; may return malformed JSON."""
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_JSON)
    fields, key = dict(fields), rng.choice(list(fields))
    if rng.random() < 0.2:
        del fields[key]
    elif rng.random() < 0.5:
        fields[key] = rng.choice(JSON_VALUES)
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice((None, 1))
    )


def _random_record(rng, record_id):
    details = (None, {"addenda": []}, {"sec_code": "", "addenda": [None, *NOTES[1:3]]})
    record = make_record(
        record_id,
        payment_id=rng.choice((*IDS[3:], "new1", "new2", None)),
        party_id=rng.choice((*CUSTOMERS, None)),
        created_at=rng.choice((*KEY_TIMES, None)),
        payment_type=rng.choice((*TYPES, None)),
        status=rng.choice((*STATUSES, None)),
        value=rng.choice((*AMOUNTS, None)),
        details=rng.choice(details),
    )
    nested_fields = ("payment_header", "amount", "parties")
    return (
        {**record, rng.choice(nested_fields): None} if rng.random() < 0.15 else record
    )


def _random_cells(rng):
    ages = [timedelta(days=days) for days in (0, 1, 16, 17, 30, 60, 90, 180)] + [
        timedelta(hours=1)
    ]
    write_timestamps = [
        epoch_micros(NOW - age) + offset for age in ages for offset in (-1, 0)
    ]
    cells = {}
    for _ in range(60):
        pools = (IDS, CUSTOMERS, KEY_TIMES, TYPES)
        payment_id, customer_id, created_at, payment_type = (
            rng.choice(pool) for pool in pools
        )
        key_parts_by_layout = {
            "by_customer": (customer_id, created_at, payment_type),
            "by_date": (created_at, payment_type, customer_id),
            "by_transaction": (payment_id, customer_id, created_at),
            "by_id": (payment_id,),
            "by_id_date": (payment_id, created_at),
            "customer_type": (customer_id, payment_type),
            "legacy": (customer_id, created_at, payment_type),
            "": (payment_id,),
            "a=b/c %": (payment_id,),
        }
        base_payment = {
            "payment_id": payment_id,
            "amount": 2.5,
            "currency": "EUR",
            "status": "SENT",
        }
        values_by_column = {
            "payment_header:payment_id": [payment_id],
            "payment_header:payment_type": [payment_type],
            "payment_header:created_at": [created_at],
            "payment_header:updated_at": [created_at],
            "payment_header:status": STATUSES,
            "amount_info:value": AMOUNT_TEXTS,
            "amount_info:currency": ("USD", "usd", ""),
            "payment_info:amount": AMOUNT_TEXTS,
            "party_info:originator:party_id": [customer_id],
            "party_info:originator:account_info": [
                _random_payload(rng, {"account_id": "AAA1"})
            ],
            "type_specific:addenda": ("[]", '["a", null]', "[1] [2]", "{}", "[1"),
            "processing_info:error_code": ("E1", ""),
            "processing_info:status_history": ("FAILED\nCOMPLETED",),
            "metadata:note": ("PREMIUM_CUSTOMER", "FAILED\n", "PENDING_LONG", "plain"),
            "cf1:base_payment": [_random_payload(rng, base_payment)],
            "cf1:type_specific_data": [
                _random_payload(rng, {"sec_code": "WEB", "addenda": ["é"]})
            ],
        }
        for layout, key_parts in key_parts_by_layout.items():
            row_key = "#".join(
                rng.choice((key_parts,) * 10 + (key_parts[:-1], (*key_parts, "x\ny")))
            )
            for column, values in values_by_column.items():
                for _ in range(rng.choice((0, 1, 1, 2))):
                    ts_micros = rng.choice(write_timestamps)
                    cell = make_cell(
                        row_key, column, rng.choice(values), ts_micros, layout
                    )
                    cells[layout, row_key, column, ts_micros] = cell
    return list(cells.values())
