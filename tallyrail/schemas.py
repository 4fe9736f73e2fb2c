"""Explicit schemas. Readers in this library never use schema inference."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TIMESTAMP = TimestampType()

# Type names supported in a ``name:TYPE`` column list.
COLUMN_TYPES = {
    "STRING": _STRING,
    "FLOAT64": _DOUBLE,
    "FLOAT": _DOUBLE,
    "TIMESTAMP": _TIMESTAMP,
}


def schema_from_text(schema_text: str) -> StructType:
    """Build a schema from a column list such as ``id:STRING,amount:FLOAT64``."""
    fields = []
    for spec in schema_text.split(","):
        name, _, type_name = (token.strip() for token in spec.partition(":"))
        if not name or type_name not in COLUMN_TYPES:
            raise ValueError(
                f"{spec!r} is not name:TYPE with a type of {sorted(COLUMN_TYPES)}"
            )
        fields.append(StructField(name, COLUMN_TYPES[type_name]))
    return StructType(fields)


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PAYMENT_COLUMNS_TEXT = (
    "transaction_id:STRING,payment_type:STRING,customer_id:STRING,amount:FLOAT64,"
    "currency:STRING,sender_account:STRING,receiver_account:STRING,payment_ts:TIMESTAMP,"
    "status:STRING,error_message:STRING,metadata:STRING"
)
PAYMENTS = schema_from_text(PAYMENT_COLUMNS_TEXT)
PAYMENT_COLUMNS = tuple(PAYMENTS.names)
OPTIONAL_PAYMENT_COLUMNS = ("error_message", "metadata")
REQUIRED_PAYMENT_COLUMNS = tuple(
    name for name in PAYMENT_COLUMNS if name not in OPTIONAL_PAYMENT_COLUMNS
)

ERRORS = _struct(
    error_type=_STRING, error_message=_STRING, raw_data=_STRING, error_ts=_TIMESTAMP
)

MESSAGES = _struct(
    message_id=_LONG,
    publish_time=_TIMESTAMP,
    ordering_key=_STRING,
    message_attributes=ArrayType(_struct(attr_name=_STRING, attr_value=_STRING)),
    payload=_STRING,
)

PAYMENT_RECORDS = _struct(
    record_id=_LONG,
    payment_header=_struct(
        payment_id=_STRING,
        payment_type=_STRING,
        version=_STRING,
        created_at=_STRING,
        updated_at=_STRING,
        status=_STRING,
    ),
    amount=_struct(value=_DOUBLE, currency=_STRING),
    parties=_struct(
        originator=_struct(
            party_id=_STRING,
            party_type=_STRING,
            account_info=_struct(
                account_id=_STRING, routing_info=_struct(type=_STRING, value=_STRING)
            ),
        )
    ),
    type_specific_data=_struct(
        sec_code=_STRING,
        addenda=ArrayType(_STRING),
        message_type=_STRING,
        charges_instruction=_STRING,
    ),
)

CELLS = _struct(
    layout=_STRING,
    row_key=_STRING,
    column_family=_STRING,
    qualifier=_STRING,
    cell_value=_STRING,
    ts_micros=_LONG,
)
CELL_COLUMNS = tuple(CELLS.names)

LOOKUP_REQUESTS = _struct(
    request_id=_LONG,
    query_type=_STRING,
    customer_id=_STRING,
    transaction_types=ArrayType(_STRING),
    start_date=_STRING,
    end_date=_STRING,
    transaction_ids=ArrayType(_STRING),
)

QUERY_LOG = _struct(
    run_id=_LONG,
    batch_id=_LONG,
    query_type=_STRING,
    layout=_STRING,
    start_time=_TIMESTAMP,
    execution_time_ms=_DOUBLE,
    row_count=_LONG,
    status=_STRING,
    error_text=_STRING,
)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "payment_messages": MESSAGES,
    "rail_messages": MESSAGES,
    "payment_records": PAYMENT_RECORDS,
    "payments": PAYMENTS,
    "payment_cells": CELLS,
    "payment_errors": ERRORS,
    "lookup_requests": LOOKUP_REQUESTS,
    "query_log": QUERY_LOG,
    "filter_runs": _struct(
        run_id=_LONG,
        layout=_STRING,
        filter_type=_STRING,
        test_case=_STRING,
        matched_rows=_LONG,
        error_text=_STRING,
    ),
    "customer_profiles": _struct(
        profile_id=_LONG,
        customer_id=_STRING,
        full_name=_STRING,
        age=_STRING,
        email=_STRING,
    ),
    "customer": _struct(c_custkey=_LONG, c_name=_STRING),
    "orders": _struct(o_orderkey=_LONG, o_custkey=_LONG),
    "lineitem": _struct(
        l_orderkey=_LONG,
        l_linenumber=IntegerType(),
        l_partkey=_LONG,
        l_quantity=_DOUBLE,
    ),
    "part": _struct(p_partkey=_LONG, p_brand=_STRING, p_type=_STRING),
    "events": _struct(
        event_id=_LONG, ts=_TIMESTAMP, user_id=_LONG, event_type=_STRING, value=_DOUBLE
    ),
    "documents": _struct(doc_id=_LONG, text=_STRING),
}
