"""Tests for message parsing against a Python reference, on JSON that lenient parsers mishandle."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from tallyrail.operators.rails import RAILS
from tallyrail.operators.registry import REGISTRY
from tallyrail.plans import messages, streams
from tallyrail.sources.inputs import read_table
from tallyrail.sources.queues import from_kafka
from tallyrail.sources.tables import error_table, warehouse_table
from tests import by_hand
from tests.builders import (
    START,
    at,
    flat_fields,
    make_message,
    rail_fields,
    write_tables,
)
from tests.by_hand import JsonNumber
from tests.helpers import assert_same_rows, collect_sorted_rows

PUBLISH_TIME = at(-0.0015)

# Synthetic test data: unusually formatted JSON values and malformed literals.
EDGE_CASE_VALUES = (
    *(
        "null",
        "true",
        '""',
        '"-12.50"',
        '"1."',
        '"1\\n"',
        '"\\u00e9\\ud83d\\ude00\\"\\\\"',
    ),
    *(
        "7",
        "100.0",
        "1.50",
        "-0.0",
        "1e2",
        "1E-7",
        "9" * 19,
        "9" * 45,
        "0." + "1" * 45,
        "1e17",
    ),
    *(
        "[]",
        '{ "z": [1.0, "é😀, 2"], "a": {"amount": null} }',
        '"{}"',
        '" { } "',
        '"{}{}"',
    ),
    '"{\\"processing\\": 1, \\"kept\\": [1.10, \\"é\\"], \\"none\\": null, \\"a\\\\\\"b\\": 2e0}"',
    *('"2024-03-01T00:00:00Z"', '"2024-03-01 24:00:00"', '"2024-03-01 23:59:60"'),
    *('"1200-02-29 00:00:00"', '"9999-12-31 23:59:59"', '"0000-01-01 00:00:00"'),
    *(
        "NaN",
        "Infinity",
        "01",
        "+1",
        ".5",
        "[1,]",
        "'text'",
        '"raw\nbreak"',
        '"\\x"',
        "1 /* c */",
    ),
)
PAYLOAD_TEMPLATES = (
    " \t{}\r\n",
    "{}x",
    "{},",
    "{}]",
    "[{}]",
    "{},1",
    "{},{{}}",
    "\ufeff{}",
    "{} ",
)


def generate_payload_variants(fields):
    """Return payload variants with each field in turn dropped, replaced or duplicated."""
    encoded_fields = [
        (json.dumps(key), json.dumps(value)) for key, value in fields.items()
    ]

    def serialize(pairs):
        return "{" + ", ".join(f"{key}: {value}" for key, value in pairs) + "}"

    payloads = [
        template.format(serialize(encoded_fields)) for template in PAYLOAD_TEMPLATES
    ]
    payloads += [
        serialize(encoded_fields)[:-1] + ",}",
        serialize(encoded_fields).replace('"amount"', '"\\u0061mount"'),
    ]
    for index, (key, _) in enumerate(encoded_fields):
        other_fields = encoded_fields[:index] + encoded_fields[index + 1 :]
        payloads += [
            serialize(other_fields),
            serialize([(key, "[]"), *encoded_fields]),
            serialize([*encoded_fields, (key, "2.50")]),
        ]
        payloads += [
            serialize([*other_fields, (key, value)]) for value in EDGE_CASE_VALUES
        ]
    return payloads


FLAT_PAYLOADS = dict(
    enumerate(
        generate_payload_variants(
            flat_fields(sender_account="😀é中x", receiver_account="😀é中")
        )
    )
)
RAIL_PAYLOADS = dict(
    enumerate(
        payload
        for rail in RAILS
        for payload in generate_payload_variants(rail_fields(rail.name))
    )
)
NORMALIZED_PAYMENTS = {
    message_id: by_hand.rail_payment(payload, RAILS)
    for message_id, payload in RAIL_PAYLOADS.items()
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    attributes = [
        {"attr_name": "Producer", "attr_value": "no"},
        None,
        {"attr_name": "producer", "attr_value": "first"},
        {"attr_name": "producer", "attr_value": "second"},
    ]

    def make_messages_with_duplicates(payloads):
        rows = [
            make_message(
                message_id,
                payload,
                PUBLISH_TIME,
                attributes if message_id % 2 else None,
            )
            for message_id, payload in payloads.items()
        ]
        return rows + rows[::3]

    folder = tmp_path_factory.mktemp("messages")
    return write_tables(
        folder,
        payment_messages=make_messages_with_duplicates(FLAT_PAYLOADS),
        rail_messages=make_messages_with_duplicates(RAIL_PAYLOADS),
    )


def get_enrichable_messages():
    parsed = {
        message_id: by_hand.flat_payment(payload)
        for message_id, payload in FLAT_PAYLOADS.items()
    }
    return {
        message_id: fields
        for message_id, fields in parsed.items()
        if fields
        and isinstance(fields.get("metadata"), str)
        and by_hand.parse_json_object(fields["metadata"]) is not None
    }


def classify_amount(amount):
    return "small" if amount < 100 else "medium" if amount < 1000 else "large"


def read_rejected_ids(spark, folder):
    errors_df = error_table(spark, f"{folder}/errors").read()
    return [
        message_id for (message_id,) in collect_sorted_rows(errors_df, "message_id")
    ]


def test_registry_validation(spark, data_dir):
    def validate_fields(fields):
        payment_type = fields.get("payment_type")
        if not isinstance(payment_type, str) or payment_type not in REGISTRY:
            return None, False, None
        schema = REGISTRY[payment_type]
        amount = fields.get("amount")
        invalid_fields = [
            key for key in schema.required if not isinstance(fields.get(key), str)
        ]
        invalid_fields += [
            key for key in schema.optional if not isinstance(fields.get(key, ""), str)
        ]
        invalid_fields += (
            []
            if isinstance(amount, JsonNumber) and not amount.is_integer
            else ["amount"]
        )
        return payment_type, not invalid_fields, sorted(invalid_fields)

    expected = [
        (message_id, *validate_fields(by_hand.parse_json_object(payload) or {}))
        for message_id, payload in RAIL_PAYLOADS.items()
    ]
    assert_same_rows(
        messages.validate_against_registry(spark, data_dir).collect(), expected
    )


def test_adding_audit_fields_preserves_original_values(spark, data_dir, tmp_path):
    rows = messages.parse_and_stamp_messages(spark, data_dir, tmp_path).collect()
    parsed = {
        message_id: by_hand.parse_json_object(payload)
        for message_id, payload in RAIL_PAYLOADS.items()
    }
    audit_fields = {
        "processing_timestamp": f"{PUBLISH_TIME.isoformat()}+00:00",
        "job_version": "1.0",
    }
    for row in rows:
        fields = parsed.pop(row.message_id)
        assert by_hand.parse_json_object(row.document) == {**fields, **audit_fields}
        assert row.field_names == sorted(fields)
        assert (row.producer, row.attribute_count) == ((None, 0), ("first", 4))[
            row.message_id % 2
        ]
        assert (row.processing_timestamp, row.job_version) == (PUBLISH_TIME, "1.0")
    assert all(fields is None for fields in parsed.values())
    assert read_rejected_ids(spark, tmp_path) == list(parsed)


def test_existing_audit_fields_are_overwritten(spark, tmp_path):
    payloads = ("{ }", '{"job_version": 0.9}', '{"job_version": null, "kept": 1.0}')
    rows = [
        make_message(message_id, payload) for message_id, payload in enumerate(payloads)
    ]
    result_df = messages.parse_and_stamp_messages(
        spark, write_tables(tmp_path, rail_messages=rows)
    )
    audit_suffix = (
        '"processing_timestamp":"2024-03-31T23:58:00+00:00","job_version":"1.0"}'
    )
    expected = ["{" + audit_suffix, "{" + audit_suffix, '{"kept":1.0,' + audit_suffix]
    assert collect_sorted_rows(result_df, "message_id", "document") == list(
        enumerate(expected)
    )


def test_validated_ingest(spark, data_dir, tmp_path):
    optional_fields = ("error_message", "metadata")
    expected = {}
    for message_id, payload in FLAT_PAYLOADS.items():
        fields = by_hand.flat_payment(payload, lenient=True)
        if fields and all(
            isinstance(fields.get(key), str | None) for key in optional_fields
        ):
            text_values = (
                fields.get(key) for key in (*by_hand.TEXT_FIELDS, *optional_fields)
            )
            expected[message_id] = (
                message_id,
                fields["number"],
                fields["payment_ts"],
                *text_values,
            )

    ingested_df = streams.stream_ingest_validated(spark, data_dir, tmp_path)
    columns = (
        "message_id",
        "amount",
        "payment_ts",
        *by_hand.TEXT_FIELDS,
        *optional_fields,
    )
    assert_same_rows(ingested_df.select(*columns).collect(), expected.values())
    assert read_rejected_ids(spark, tmp_path) == sorted(
        FLAT_PAYLOADS.keys() - expected.keys()
    )


def test_enriched_ingest(spark, data_dir, tmp_path):
    ingested_df = streams.stream_ingest_enriched(spark, data_dir, tmp_path)
    expected = get_enrichable_messages()
    assert read_rejected_ids(spark, tmp_path) == sorted(
        FLAT_PAYLOADS.keys() - expected.keys()
    )
    for row in ingested_df.collect():
        fields = expected.pop(row.message_id)
        amount = fields["number"]
        error = fields.get("error_message", "")
        sender = fields["sender_account"]
        receiver = fields["receiver_account"]
        delay_ms = int(
            (PUBLISH_TIME - fields["payment_ts"]) / timedelta(milliseconds=1)
        )
        enrichment = {
            "processing": {
                "processed_timestamp": f"{PUBLISH_TIME:%Y-%m-%d %H:%M:%S}",
                "processing_delay_ms": delay_ms,
                "processor_version": "1.0.0",
            },
            "payment_metrics": {
                "amount_category": classify_amount(amount),
                "amount_cents": (
                    int(amount * 100) if abs(amount * 100) < 2**63 else None
                ),
                "is_high_value": amount >= 1000,
            },
            "account_analysis": {
                "accounts_match": sender == receiver,
                "account_prefix": sender[:3],
                "is_internal": sender[:3] == receiver[:3],
            },
        }
        assert json.loads(row.metadata) == {
            **json.loads(fields["metadata"]),
            **enrichment,
        }
        assert row.metadata.count('"processing"') == 1
        expected_columns = {
            "amount": amount,
            "error_message": error if isinstance(error, str) else None,
            "processing_delay_ms": delay_ms,
            **enrichment["payment_metrics"],
            **enrichment["account_analysis"],
        }
        assert {name: row[name] for name in expected_columns} == expected_columns
    assert not expected


def test_dual_write_preserves_amount_formatting(spark, data_dir, tmp_path):
    cells_df = streams.stream_dual_write(spark, data_dir, tmp_path)
    expected = get_enrichable_messages()

    def get_cell_values(qualifier):
        filtered_df = cells_df.filter(F.col("qualifier") == qualifier)
        return dict(collect_sorted_rows(filtered_df, "message_id", "cell_value"))

    assert get_cell_values("amount") == {
        message_id: by_hand.text_of(fields["amount"])
        for message_id, fields in expected.items()
    }
    expected_cents = {
        message_id: str(int(fields["number"] * 100))
        for message_id, fields in expected.items()
    }
    assert get_cell_values("payment_analysis:amount_cents") == expected_cents
    assert cells_df.count() == 18 * len(expected)
    warehouse_df = warehouse_table(spark, tmp_path / "warehouse").read()
    assert collect_sorted_rows(warehouse_df, "message_id") == [
        (message_id,) for message_id in expected
    ]


def test_large_value_is_not_truncated(spark, tmp_path):
    memo = {"lines": ['1 "quoted"\n' * 100_000, *(n / 4 for n in range(20_000))]}
    rows = [make_message(1, json.dumps(rail_fields("ACH", memo=memo)))]
    (row,) = messages.normalize_ach(
        spark, write_tables(tmp_path, rail_messages=rows)
    ).collect()
    assert row.memo == json.dumps(memo, separators=(",", ":"))


def test_published_payments_round_trip(spark, odd_dir, tmp_path):
    published_df = messages.publish_payment_messages(spark, odd_dir, tmp_path)
    lines = [
        line
        for (line,) in collect_sorted_rows(
            spark.read.text(f"{tmp_path}/messages"), "value"
        )
    ]
    assert collect_sorted_rows(published_df, "payload") == [(line,) for line in lines]

    payments = read_table(spark, odd_dir, "payments").collect()
    expected = [flat_fields(**row.asDict()) for row in payments]
    actual = map(json.loads, lines)
    assert sorted(repr(sorted(fields.items())) for fields in actual) == sorted(
        repr(sorted(fields.items())) for fields in expected
    )


def test_kafka_message_ids_derive_from_partition_and_offset(spark):
    records_df = spark.createDataFrame(
        [
            (b"CU1", b"{}", 0, 5, START, [("producer", b"teller")]),
            (None, None, 1, 5, START, None),
        ],
        """key binary, value binary, partition int, offset bigint, timestamp timestamp,
           headers array<struct<key: string, value: binary>>""",
    )
    assert collect_sorted_rows(from_kafka(records_df)) == [
        (5, START, "CU1", [("producer", "teller")], "{}"),
        (2**48 + 5, START, None, None, ""),
    ]
