"""Tests for parsing payments from a line-delimited file queue, including JSON parser limits."""

import pytest
from pyspark.sql import functions as F

from tallyrail.functions.json_values import as_text
from tallyrail.operators.parsing import validate_json, with_json_fields
from tests.builders import make_dataframe, make_message, write_tables
from tests.helpers import collect_sorted_rows

# Each entry is (builder of a valid synthetic JSON object, size within the limit, size over it).
LIMITS = {
    "depth": (lambda size: '{"a":' + "[" * size + "]" * size + "}", 900, 1_200),
    "digits": (lambda size: '{"a":0.' + "7" * size + "}", 900, 1_200),
    "key": (lambda size: '{"' + "k" * size + '":1}', 40_000, 60_000),
    "string": (lambda size: '{"a":"' + "x" * size + '"}', 10_000_000, 21_000_000),
}


@pytest.mark.parametrize("limit", LIMITS)
def test_valid_json_over_parser_limit_is_rejected_with_limit_error(
    spark, tmp_path, limit
):
    make_payload, *sizes = LIMITS[limit]
    messages = [
        make_message(message_id, make_payload(size))
        for message_id, size in enumerate(sizes)
    ]
    data_dir = write_tables(tmp_path, payment_messages=messages)
    validated_df = validate_json(
        spark.read.parquet(f"{data_dir}/payment_messages.parquet")
    )
    (_, within_limit_error), (_, over_limit_error) = collect_sorted_rows(
        validated_df, "message_id", "rejection.error_message"
    )
    assert within_limit_error is None and "parser's limits" in over_limit_error


def test_as_text_preserves_negative_zero(spark):
    messages_df = make_dataframe(
        spark,
        "payment_messages",
        [make_message(1, '{"a": -0, "b": 0, "c": "0", "d": null}')],
    )
    text_columns = (
        as_text(F.col("payload"), F.lit(key), F.col("members")[key]) for key in "abcd"
    )
    assert collect_sorted_rows(
        with_json_fields(messages_df, "payload").select(*text_columns)
    ) == [("-0", "0", "0", None)]
