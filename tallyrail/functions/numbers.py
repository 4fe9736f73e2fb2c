"""Number parsing and formatting for the cell store and messages."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrail.functions.logic import let

INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"

# Decimals of up to 15 digits round-trip through a double without precision loss.
_SAFE_DIGITS = 15

# Methods on Spark's classpath, used for the rare numbers that Java 17 formats imprecisely.
_SHORTEST_DECIMAL_METHOD = (
    "com.fasterxml.jackson.core.io.schubfach.DoubleToDecimal",
    "toString",
)
_EXACT_DECIMAL_METHOD = ("scala.math.BigDecimal", "exact")


def decimal_value(text: Column) -> Column:
    """Parse a plain decimal such as ``-12.50`` as a double; return null for any other text."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, such as ``12500000.0``.

    The result has no exponent and at least one fractional digit. Spark's string cast handles
    typical amounts; only very large, very small and high-precision numbers need the fallback.
    """
    text = number.cast("string")
    is_cast_safe = ~text.contains("E") & (F.length(text) <= _SAFE_DIGITS + 1)
    shortest_repr = F.java_method(*map(F.lit, _SHORTEST_DECIMAL_METHOD), number)
    return F.when(is_cast_safe, text).when(
        number.isNotNull(), let(shortest_repr, _expand_scientific_notation)
    )


def integer_digits(number: Column) -> Column:
    """Truncate a double toward zero and format it without an exponent; null if it is not finite."""
    exact_repr = F.java_method(*map(F.lit, _EXACT_DECIMAL_METHOD), number)
    magnitude = F.abs(number)
    return F.when(magnitude < 2.0**63, number.try_cast("long").cast("string")).when(
        magnitude < inf, exact_repr
    )


def _expand_scientific_notation(text: Column) -> Column:
    zero = F.lit("0")
    digits = F.rtrim(F.translate(F.substring_index(text, "E", 1), "-.", ""), zero)
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    padded = F.concat(
        F.repeat(zero, -exponent),
        digits,
        F.repeat(zero, exponent + 2 - F.length(digits)),
    )
    sign = F.when(text.startswith("-"), "-").otherwise("")
    expanded = F.concat(
        sign, F.overlay(padded, F.lit("."), F.greatest(exponent, F.lit(0)) + 2, 0)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part * 100.0, total)
