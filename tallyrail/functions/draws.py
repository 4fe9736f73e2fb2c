"""Deterministic random values derived from a seed and row number, independent of partitioning."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyrail.functions.text import text_array


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate random values for each ``row``. Samples with different names are independent."""

    row: Column
    seed: int

    def _bits(self, name: str) -> Column:
        return F.xxhash64(F.lit(f"{self.seed}/{name}"), self.row)

    def fraction(self, name: str) -> Column:
        """Return a uniform random double in [0, 1)."""
        return F.shiftrightunsigned(self._bits(name), 11) / 2.0**53

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a uniform random integer from ``low`` to ``high``, inclusive."""
        if high < low:
            raise ValueError(f"there is no {name} to draw: the range is empty")
        return F.pmod(self._bits(name), F.lit(high - low + 1)) + low

    def money(self, name: str, low: int, high: int) -> Column:
        """Return a uniform random amount from ``low`` to ``high``, with two decimal places."""
        return self.integer(name, low * 100, high * 100) / 100

    def code(
        self, name: str, prefix: str, low: int, high: int, digits: int = 1
    ) -> Column:
        """Return ``prefix`` plus a uniform random integer, zero-padded to at least ``digits``."""
        number = self.integer(name, low, high).cast("string")
        return F.concat(
            F.lit(prefix), F.repeat(F.lit("0"), digits - F.length(number)), number
        )

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Sample one of ``options`` uniformly."""
        return text_array(options)[self.integer(name, 0, len(options) - 1).cast("int")]

    def weighted(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.fraction(name) * sum(weights.values())
        upper_bounds = zip(weights, accumulate(weights.values()), strict=True)
        return F.coalesce(
            *(F.when(sample < bound, option) for option, bound in upper_bounds),
            F.lit(list(weights)[-1]),
        )

    def uuid(self, name: str) -> Column:
        """Return a string formatted as a version 4 UUID.

        It embeds all 64 bits of a hash that is bijective on 64-bit integers, so it is unique per row.
        """
        unique_hex, filler_hex = (
            F.lpad(F.hex(self._bits(f"{name}/{part}")), 16, "0")
            for part in ("unique", "filler")
        )
        groups = (
            F.substring(unique_hex, 1, 8),
            F.substring(unique_hex, 9, 4),
            F.concat(F.lit("4"), F.substring(filler_hex, 1, 3)),
            F.concat(F.lit("8"), F.substring(filler_hex, 4, 3)),
            F.concat(F.substring(unique_hex, 13, 4), F.substring(filler_hex, 7, 8)),
        )
        return F.lower(F.concat_ws("-", *groups))
