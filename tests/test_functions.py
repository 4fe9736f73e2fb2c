"""Tests for column expressions, using plain Python results as the reference."""

import random
import re
import sys
from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyrail.functions import times
from tallyrail.functions.json_values import array_length
from tallyrail.functions.numbers import decimal_value, integer_digits, shortest_decimal
from tallyrail.functions.text import (
    ascii_upper,
    regex_fullmatch,
    strip,
    text_array,
    unicode_lower,
)


@pytest.fixture
def evaluate(spark):
    """Apply a column function to a list of values."""

    def run(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(function(F.col("value"))).collect()]

    return run


def plain_repr(number):
    text = format(Decimal(repr(number)), "f")
    return text if "." in text else f"{text}.0"


def test_shortest_decimal_matches_python_repr(evaluate):
    rng = random.Random(3)
    numbers = [
        0.0,
        -0.0,
        0.1 + 0.2,
        1e-7,
        12_500_000.0,
        2e23,
        1e23,
        2.0**63,
        sys.float_info.max,
    ]
    numbers += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 40) for _ in range(3000)]
    numbers += [
        round(rng.uniform(0, 10.0 ** rng.randint(1, 14)), 2) for _ in range(3000)
    ]
    actual = evaluate(shortest_decimal, [*numbers, None], "double")
    assert actual == [*map(plain_repr, numbers), None]


def test_integer_digits_are_exact(evaluate):
    numbers = [1998.9999, -0.5, 2.0**63, -1.2345e47, sys.float_info.max]
    actual = evaluate(
        integer_digits, [*numbers, float("inf"), float("nan"), None], "double"
    )
    assert actual == [*(str(int(number)) for number in numbers), None, None, None]


def test_decimal_value_parses_only_plain_decimals(evaluate):
    invalid = ["", "1e3", "+1", ".5", "5.", " 1", "1\n", "NaN", "٤", None]
    assert evaluate(decimal_value, ["-012.50", *invalid]) == [
        -12.5,
        *[None] * len(invalid),
    ]


def test_regex_fullmatch_matches_entire_string(evaluate):
    patterns = (
        "a.*",
        ".*#b",
        "a|ab|",
        "a%_",
        "ab?c",
        "ab*",
        "a{2}",
        "a.c",
        "(a|b)c",
        r"a\.c",
        "",
    )
    texts = [
        "",
        "a",
        "aa",
        "ab",
        "ac",
        "abc",
        "a.c",
        "a\nc",
        "a%_",
        "axy",
        "x\n#b",
        "#b\n",
        "bc",
    ]
    actual = evaluate(
        lambda text: F.array(*(regex_fullmatch(text, p) for p in patterns)), texts
    )
    assert actual == [
        [bool(re.fullmatch(p, text, re.DOTALL)) for p in patterns] for text in texts
    ]


def test_strip_and_case_conversion_handle_unicode(evaluate):
    texts = ["  ΟΔΟΣ\u3000İI \t\n", "\u0085", "straße ı"]
    assert evaluate(strip, texts) == [text.strip() for text in texts]
    assert evaluate(unicode_lower, texts) == [text.lower() for text in texts]
    assert evaluate(ascii_upper, ["wıre ß"]) == ["WıRE ß"]


def test_text_array_preserves_string_literals(evaluate):
    for texts in ([], ["it's", "back\\slash\\", '"é"\n', ""]):
        assert evaluate(lambda _, texts=texts: text_array(texts), [None]) == [texts]


def test_array_length_requires_single_json_array(evaluate):
    texts = [
        "[]",
        " [1, [2, 3]] ",
        '[1], "items": [2, 3]',
        "[1]]",
        "[1,]",
        "{}",
        "null",
        None,
    ]
    assert evaluate(array_length, texts) == [0, 2, None, None, None, None, None, None]


def test_parse_utc_returns_null_for_invalid_timestamps(evaluate):
    texts = [
        "2024-02-29T23:59:59",
        "2023-02-29T00:00:00",
        "2024-01-01T24:00:00",
        "2024-1-1T0:0:0",
    ]
    parsed = evaluate(lambda text: times.parse_utc(text, times.KEY_TIME_PATTERN), texts)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), None, None, None]


def test_time_functions_ignore_session_timezone(evaluate, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 7, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    formatted = evaluate(times.offset_time_text, timestamps, "timestamp")
    assert formatted == [ts.isoformat() for ts in timestamps]
    assert evaluate(times.utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(lambda ts: times.window_start(ts, 60), timestamps, "timestamp") == [
        ts.replace(second=0, microsecond=0, tzinfo=None) for ts in timestamps
    ]


def test_naive_datetimes_are_treated_as_utc():
    aware = datetime(2024, 3, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert times.epoch_micros(aware) == times.epoch_micros(datetime(2024, 3, 1))
    assert times.format_key_time(aware) == "2024-03-01T00:00:00"
