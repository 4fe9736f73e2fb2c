"""Strict JSON object parsing that preserves JSON types and detects missing keys.

An object is parsed into its top-level *members*, each a variant. Unlike a struct read by
``from_json``, this distinguishes a missing key from a null and the number 5 from the string "5".
Use :func:`tallyrail.operators.parsing.with_json_fields` to add them to a DataFrame.

Variants normalize number formatting (100.0 becomes 100) and sort nested keys. Functions that need
the original formatting or key order also take the object's ``text`` and the member's ``key``, and
reparse the text only for the affected values.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrail.functions.logic import any_of, let
from tallyrail.functions.numbers import INTEGER_PATTERN, decimal_value

KEEP_NULLS = {"ignoreNullFields": "false"}

_STRING_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_NUMBER_PATTERN = rf'\G((?:{_STRING_TOKEN_PATTERN}|[^"0-9-]++)*+)([-+.0-9eE]++)'
# Marks a number temporarily encoded as a string. Unicode reserves U+FDD0 for internal use.
_NUMBER_MARKER = "\ufdd0number:"
# Variants store integers of up to this many characters as BIGINT; longer ones may be DECIMAL.
_BIGINT_DIGITS = 18


def parse_object(text: Column, keys: Iterable[str] | None = None) -> Column:
    """Parse ``text`` into its members, or return null unless it is exactly one JSON object.

    Returns a struct of ``keys`` if given, otherwise a map of all members, which has slower lookups.
    """
    if keys is None:
        return _parse_single_value(text, "map<string, variant>")
    fields = ", ".join(f"`{key}`: variant" for key in dict.fromkeys(keys))
    return _parse_single_value(text, f"struct<{fields}>")


def select_members(
    members: Column,
    keys: Iterable[str],
    defaults: Mapping[str, str | None] | None = None,
) -> Column:
    """Select members into a map in ``keys`` order. Missing ones get their default string or null."""
    pairs = []
    for key in keys:
        value = members[key]
        default = (defaults or {}).get(key)
        if default is not None:
            value = F.coalesce(value, F.lit(default).cast("variant"))
        pairs += [F.lit(key), value]
    return F.create_map(*pairs).cast("map<string, variant>")


def array_length(text: Column) -> Column:
    """Return the element count if ``text`` is exactly one JSON array, otherwise null."""
    return F.array_size(_parse_single_value(text, "array<variant>"))


def is_string(value: Column) -> Column:
    """Check whether a member is a JSON string; false if it is absent."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def is_missing(value: Column) -> Column:
    """Check whether a member is absent or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_float(text: Column, key: Column, value: Column) -> Column:
    """Check whether a member is a number written with a fractional part or an exponent."""
    return _type_of(value).isin("DECIMAL", "DOUBLE").eqNullSafe(True) & ~(
        as_text(text, key, value).rlike(INTEGER_PATTERN)
    )


def as_string(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other value."""
    return F.when(is_string(value), value.cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other value."""
    return F.when(
        _type_of(value).isin("BIGINT", "DECIMAL", "DOUBLE"), value.try_cast("double")
    )


def as_amount(value: Column) -> Column:
    """Return a JSON number or plain decimal string as a double, or null for any other value."""
    return F.coalesce(as_number(value), decimal_value(as_string(value)))


def as_text(text: Column, key: Column, value: Column) -> Column:
    """Convert a member to text: strings are unquoted, nulls stay null, others are compact JSON."""
    value_type = _type_of(value)
    value_str = value.cast("string")
    return F.when(value_type.isin("STRING", "BOOLEAN", "VOID"), value_str).when(
        value.isNotNull(),
        F.coalesce(
            # Zero may have been written as -0, so it falls back to the raw value.
            F.when((value_type == "BIGINT") & (value_str != "0"), value_str),
            F.when(
                value_type == "DECIMAL",
                let(value_str, lambda digits: _infer_decimal_literal(text, digits)),
            ),
            _extract_raw_value(text, key),
        ),
    )


def as_identifier(text: Column, key: Column, value: Column) -> Column:
    """Return a string or arbitrary-length integer member as text, or null for any other value."""
    large_integer = F.regexp_substr(
        _extract_raw_value(text, key), F.lit(INTEGER_PATTERN)
    )
    return F.when(_type_of(value).isin("STRING", "BIGINT"), value.cast("string")).when(
        F.abs(as_number(value)) >= 10.0**_BIGINT_DIGITS, large_integer
    )


def set_members(text: Column, members: Column, updates: Mapping[str, Column]) -> Column:
    """Add or replace members in a JSON object's text, preserving the other members as written.

    ``members`` must have been parsed with at least the keys of ``updates``.
    """
    updates_json = F.to_json(
        F.struct(*(value.alias(key) for key, value in updates.items())), KEEP_NULLS
    )
    has_existing_key = any_of(members[key].isNotNull() for key in updates)
    unchanged_members = F.when(
        has_existing_key, _members_except(text, updates)
    ).otherwise(_strip_braces(text))
    prefix = let(
        unchanged_members,
        lambda fragment: F.when(fragment != "", F.concat(fragment, F.lit(","))),
    )
    merged_json = F.concat_ws("", F.lit("{"), prefix, F.substr(updates_json, F.lit(2)))
    return F.when(members.isNotNull(), merged_json)


def _parse_single_value(text: Column, schema: str) -> Column:
    """Parse one JSON value as ``schema``; return null on a schema mismatch or trailing content.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content,
    the text is wrapped in an array with its own hash as a sentinel. The sentinel is parsed as the
    second element only if nothing follows the first value.
    """
    sentinel = F.xxhash64(text)
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def extract_value(parsed_array: Column) -> Column:
        is_single_value = F.try_variant_get(parsed_array, "$[1]", "bigint") == sentinel
        return F.when(is_single_value, F.try_variant_get(parsed_array, "$[0]", schema))

    return let(F.try_parse_json(wrapped_json), extract_value)


def _type_of(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1)


def _strip_braces(text: Column) -> Column:
    whitespace = F.lit(" \t\r\n")
    body = let(
        F.btrim(text, whitespace),
        lambda trimmed: F.substring(trimmed, 2, F.length(trimmed) - 2),
    )
    return F.btrim(body, whitespace)


def _members_except(text: Column, keys: Iterable[str]) -> Column:
    """Serialize all members except ``keys`` as comma-separated ``"key":value`` pairs."""

    def serialize_entry(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        is_string_or_null = is_string(value) | F.is_variant_null(value)
        value_json = F.when(is_string_or_null, F.to_json(value)).otherwise(
            _extract_raw_value(text, key)
        )
        return F.concat(F.to_json(key.cast("variant")), F.lit(":"), value_json)

    remaining_members = F.map_filter(
        parse_object(text), lambda key, _: ~key.isin(*keys)
    )
    return F.array_join(
        F.transform(F.map_entries(remaining_members), serialize_entry), ","
    )


def _infer_decimal_literal(text: Column, digits: Column) -> Column:
    """Infer a decimal's original literal, or return null if it may have had more zeros or a sign."""
    literal = F.when(digits.contains("."), digits).otherwise(
        F.concat(digits, F.lit(".0"))
    )
    is_ambiguous = (
        text.contains(F.concat(literal, F.lit("0")))
        | (F.length(digits) > _BIGINT_DIGITS)
        | (digits == "0")
    )
    return F.when(~is_ambiguous, literal)


def _extract_raw_value(text: Column, key: Column) -> Column:
    """Extract a non-string member as compact JSON, parsing numbers as strings to preserve them."""
    marked_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )
    entries = F.map_entries(F.from_json(marked_json, "map<string, string>"))
    last_entry = F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )
    unmarked_json = F.regexp_replace(
        last_entry["value"], f'"?{_NUMBER_MARKER}([-+.0-9eE]++)"?', "$1"
    )
    tokens = F.regexp_extract_all(
        unmarked_json, F.lit(f'{_STRING_TOKEN_PATTERN}|[^"]++'), 0
    )
    # from_json escapes non-BMP characters; a round trip through a variant unescapes them.
    unescaped_tokens = F.transform(
        tokens,
        lambda token: F.when(
            token.contains("\\u"), F.to_json(F.parse_json(token))
        ).otherwise(token),
    )
    return F.array_join(unescaped_tokens, "")
