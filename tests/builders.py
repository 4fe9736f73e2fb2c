"""Builders for test rows and tables. All names, accounts and payments are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyrail.schemas import TABLES

START = datetime(2024, 3, 31, 23, 58)


def at(seconds):
    return START + timedelta(seconds=seconds)


def make_payment(transaction_id="T1", **overrides):
    return {
        "transaction_id": transaction_id,
        "payment_type": "DEBIT",
        "customer_id": "CU1",
        "amount": 19.99,
        "currency": "USD",
        "sender_account": "AAA1",
        "receiver_account": "BBB2",
        "payment_ts": START,
        "status": "COMPLETED",
        "error_message": None,
        "metadata": '{"channel": "web"}',
        **overrides,
    }


def flat_fields(transaction_id="T1", **overrides):
    """Build the fields of a flat payment message."""
    fields = make_payment(transaction_id, **overrides)
    payment_ts = fields.pop("payment_ts")
    return {"timestamp": f"{payment_ts:%Y-%m-%d %H:%M:%S}", **fields}


def flat_payload(transaction_id="T1", **overrides):
    return json.dumps(flat_fields(transaction_id, **overrides))


def rail_fields(rail, **overrides):
    """Build the fields of a rail message that passes normalization and registry validation."""
    keys = {
        "ACH": """ach_transaction_id sender_routing_number sender_account_number sec_code memo
            receiver_routing_number receiver_account_number company_entry_description""",
        "WIRE": """wire_id currency sender_bank_code sender_account receiver_bank_code
            receiver_account correspondent_bank purpose_code instruction_code beneficiary_account
            beneficiary_bank_code originator_account originator_bank_code charges_details""",
        "RTP": """rtp_id currency sender_bank_id sender_account receiver_bank_id receiver_account
            settlement_speed purpose remittance_info creditor_account debtor_account
            settlement_date end_to_end_id""",
    }[rail].split()
    common = {
        "payment_type": rail,
        "customer_id": "CU1",
        "customer_type": "FIRM",
        "amount": 250.5,
    }
    return {
        **common,
        **{key: f"0{index}" for index, key in enumerate(keys)},
        **overrides,
    }


def make_message(message_id, payload, publish_time=START, attributes=None):
    return {
        "message_id": message_id,
        "publish_time": publish_time,
        "ordering_key": None,
        "message_attributes": attributes,
        "payload": payload,
    }


def make_record(
    record_id,
    payment_id="P1",
    party_id="CU1",
    created_at="2024-03-15T10:00:00",
    payment_type="ACH",
    status="PENDING",
    value=100.0,
    details=None,
):
    account = {"account_id": "Zoë", "routing_info": {"type": "ABA", "value": None}}
    return {
        "record_id": record_id,
        "payment_header": {
            "payment_id": payment_id,
            "payment_type": payment_type,
            "version": "1.0",
            "created_at": created_at,
            "updated_at": created_at if status else None,
            "status": status,
        },
        "amount": {"value": value, "currency": "USD"},
        "parties": {"originator": {"party_id": party_id, "account_info": account}},
        "type_specific_data": details,
    }


def make_request(
    request_id,
    query_type="by_customer",
    customer_id="CU1",
    start="2024-03-01T00:00:00",
    end="2024-03-31T23:59:59",
    types=None,
    ids=None,
):
    values = (request_id, query_type, customer_id, types, start, end, ids)
    return dict(zip(TABLES["lookup_requests"].names, values, strict=True))


def make_cell(row_key, column, value, ts_micros=1, layout="by_id"):
    """Build a ``payment_cells`` row. ``column`` has the format ``family:qualifier``."""
    family, _, qualifier = column.partition(":")
    values = (layout, row_key, family, qualifier, value, ts_micros)
    return dict(zip(TABLES["payment_cells"].names, values, strict=True))


def arrow_table(table_name, rows):
    schema = to_arrow_schema(TABLES[table_name], timestamp_utc=table_name != "events")
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(spark, table_name, rows):
    """Create a DataFrame from ``rows`` using the named table's schema."""
    return spark.createDataFrame(arrow_table(table_name, rows))


def add_file(data_dir, table_name, rows):
    """Append a Parquet file of ``rows`` to a table in ``data_dir`` and return the table's path."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def write_tables(data_dir, **tables):
    for table_name, rows in tables.items():
        add_file(data_dir, table_name, rows)
    return str(data_dir)
