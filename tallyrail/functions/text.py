"""Locale-independent string expressions."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrail.functions.logic import any_of

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_LITERAL_CHAR_PATTERN = r"[^\\.^$|?*+()\[\]{}]"


def text_array(texts: Iterable[str]) -> Column:
    """Build a string array literal, avoiding the per-element JVM calls made by ``F.lit``."""
    quoted = ("'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'" for text in texts)
    return F.expr(f"CAST(array({', '.join(quoted)}) AS array<string>)")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace in linear time."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def split_on_whitespace(text: Column) -> Column:
    """Split on runs of Unicode whitespace. The first and last elements may be empty."""
    return F.split(text, f"{_WHITESPACE_PATTERN}++")


def unicode_lower(text: Column) -> Column:
    """Convert to lowercase using the Unicode root locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only, so that non-ASCII letters never map to ASCII ones."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def regex_fullmatch(text: Column, pattern: str) -> Column:
    """Check whether a regex matches the entire string, with the dot also matching newlines.

    Spark can't push down regex predicates. Patterns made of literals, ``.*`` and ``|`` are
    therefore rewritten as LIKE, and a literal prefix becomes a ``startswith`` filter. This lets
    Parquet skip row groups based on their statistics.
    """
    if re.fullmatch(rf"(?:{_LITERAL_CHAR_PATTERN}|\.\*|\|)*", pattern):
        return any_of(
            _matches_wildcards(text, alternative) for alternative in pattern.split("|")
        )
    predicate = text.rlike(rf"(?s)\A(?:{pattern})\z")
    return predicate if "|" in pattern else _add_prefix_filter(text, pattern, predicate)


def _matches_wildcards(text: Column, pattern: str) -> Column:
    if ".*" not in pattern:
        return text == pattern
    like_pattern = re.sub("[%_]", r"\\\g<0>", pattern).replace(".*", "%")
    return _add_prefix_filter(text, pattern, text.like(like_pattern))


def _add_prefix_filter(text: Column, pattern: str, predicate: Column) -> Column:
    prefix = re.match(rf"(?:{_LITERAL_CHAR_PATTERN}(?![?*{{]))*", pattern).group()
    return text.startswith(prefix) & predicate if prefix else predicate
