"""Cell store filters that can be composed with chains, unions and conditionals.

A filter that evaluates each cell independently is a boolean ``Column``. Any combination of these
remains a single predicate, which Spark pushes down to the scan. A filter that needs a whole store
row, or that modifies cells, is a DataFrame transformation. Regex patterns must match the entire
string, and string ranges compare UTF-8 bytes.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.draws import RandomColumnGenerator
from tallyrail.functions.logic import all_of, any_of, matching_condition_names
from tallyrail.functions.numbers import decimal_value
from tallyrail.functions.text import regex_fullmatch
from tallyrail.functions.times import epoch_micros
from tallyrail.layouts import AMOUNT, CANONICAL_AMOUNT, StoreColumn
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.ranking import top_n_per_group, with_row_number
from tallyrail.operators.store_rows import (
    COLUMN_KEYS,
    ROW_KEYS,
    is_column,
    apply_per_store_row,
    version_columns,
)

CellFilter = Column | Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Range:
    """A range of strings or numbers. A bound of None leaves that side unbounded."""

    start: str | float | None = None
    end: str | float | None = None
    include_start: bool = True
    include_end: bool = False

    @classmethod
    def closed(cls, start: str | float | None, end: str | float | None) -> "Range":
        """Create a range with both bounds inclusive."""
        return cls(start, end, include_end=True)

    def holds(self, value: Column) -> Column:
        conditions = []
        if self.start is not None:
            conditions.append(
                value >= self.start if self.include_start else value > self.start
            )
        if self.end is not None:
            conditions.append(
                value <= self.end if self.include_end else value < self.end
            )
        return all_of(conditions or [value.isNotNull()])


def pass_all() -> Column:
    return F.lit(True)


def block_all() -> Column:
    return F.lit(False)


def key_is(*keys: str) -> Column:
    return F.col("row_key").isin(*keys)


def key_starts_with(prefix: str) -> Column:
    return F.col("row_key").startswith(prefix)


def key_matches(*patterns: str) -> Column:
    return any_of(regex_fullmatch(F.col("row_key"), pattern) for pattern in patterns)


def key_in(*ranges: Range) -> Column:
    return any_of(key_range.holds(F.col("row_key")) for key_range in ranges)


def key_in_layout_ranges(ranges: Mapping[str, Iterable[Range]]) -> Column:
    """Match row keys that fall in any of the ranges given for their layout."""
    return any_of(
        (F.col("layout") == name) & key_in(*bounds) for name, bounds in ranges.items()
    )


def row_sample(probability: float, seed: int = 0) -> Column:
    """Sample whole store rows deterministically by hashing the seed, layout and row key."""
    if not 0 <= probability <= 1:
        raise ValueError(f"probability {probability} is not between 0 and 1")
    return (
        RandomColumnGenerator(F.xxhash64(*ROW_KEYS), seed).fraction("row sample")
        < probability
    )


def family_is(*families: str) -> Column:
    return F.col("column_family").isin(*families)


def family_matches(pattern: str) -> Column:
    return regex_fullmatch(F.col("column_family"), pattern)


def qualifier_is(*qualifiers: str) -> Column:
    return F.col("qualifier").isin(*qualifiers)


def qualifier_matches(pattern: str) -> Column:
    return regex_fullmatch(F.col("qualifier"), pattern)


def qualifier_in(qualifier_range: Range) -> Column:
    return qualifier_range.holds(F.col("qualifier"))


def columns_named(column_list: str) -> Column:
    """Match cells against a comma-separated list of ``family`` and ``family:qualifier`` items."""
    column_specs = (spec.partition(":") for spec in column_list.split(","))
    return any_of(
        is_column(StoreColumn(family, qualifier)) if separator else family_is(family)
        for family, separator, qualifier in column_specs
    )


def value_is(*values: str) -> Column:
    return F.col("cell_value").isin(*values)


def value_matches(pattern: str) -> Column:
    return regex_fullmatch(F.col("cell_value"), pattern)


def value_in(value_range: Range) -> Column:
    """Match values in a bytewise range, where '9.5' sorts after '1000.0'. See :func:`amount_in`."""
    return value_range.holds(F.col("cell_value"))


def amount_in(*ranges: Range) -> Column:
    """Match amount cells whose numeric value falls in any of the ranges."""
    amount = decimal_value(F.col("cell_value"))
    return is_column(AMOUNT, CANONICAL_AMOUNT) & any_of(
        bounds.holds(amount) for bounds in ranges
    )


def written_in(start: datetime | None = None, end: datetime | None = None) -> Column:
    """Match versions with a timestamp from ``start`` (inclusive) to ``end`` (exclusive)."""
    bounds_micros = (None if ts is None else epoch_micros(ts) for ts in (start, end))
    return Range(*bounds_micros).holds(F.col("ts_micros"))


def strip_values(cells: DataFrame) -> DataFrame:
    """Replace every cell value with an empty string."""
    return cells.withColumn("cell_value", F.lit(""))


def newest_versions(count: int = 1, rank: str | None = None) -> CellFilter:
    """Keep the latest ``count`` versions per column. ``rank`` names an optional rank column."""
    if count < 1:
        raise ValueError("at least one version must be kept")

    def filter_cells(cells: DataFrame) -> DataFrame:
        latest = top_n_per_group(
            cells, COLUMN_KEYS, _version_order_desc(cells), count, rank or "_rank"
        )
        return latest.drop("_rank")

    return filter_cells


def page_of_row(
    offset: int = 0, limit: int | None = None, position: str | None = None
) -> CellFilter:
    """Paginate each store row's cells, ordered by family, qualifier and descending version.

    ``position`` names an optional output column for each cell's position in that order.
    """
    if offset < 0 or (limit or 0) < 0:
        raise ValueError("offset and limit must not be negative")
    pos_col = position or "_position"

    def filter_cells(cells: DataFrame) -> DataFrame:
        order = ["column_family", "qualifier", *_version_order_desc(cells)]
        if limit is None:
            ranked = with_row_number(cells, ROW_KEYS, order, pos_col)
        else:
            end = offset + limit
            ranked = apply_per_store_row(
                cells, lambda df: top_n_per_group(df, ROW_KEYS, order, end, pos_col)
            )
        return ranked.filter(F.col(pos_col) > offset).drop("_position")

    return filter_cells


def apply_filter(cells: DataFrame, cell_filter: CellFilter) -> DataFrame:
    """Apply a predicate or transformation filter to the cells."""
    return (
        cells.filter(cell_filter)
        if isinstance(cell_filter, Column)
        else cell_filter(cells)
    )


def chain_filters(*filters: CellFilter) -> CellFilter:
    """Compose filters in sequence, applying each to the output of the previous one."""
    if _are_predicates(*filters):
        return all_of(filters)
    return lambda cells: reduce(apply_filter, filters, cells)


def union(*filters: CellFilter) -> CellFilter:
    """Build a filter that returns the deduplicated union of the filters' outputs."""
    if _are_predicates(*filters):
        return any_of(filters)
    return lambda cells: _union_all(
        apply_filter(cells, branch) for branch in filters
    ).distinct()


def labelled_union(
    branches: Mapping[str, CellFilter], label_col: str = "labels"
) -> CellFilter:
    """Build a :func:`union` that labels each cell with the sorted names of matching branches."""
    branches = dict(sorted(branches.items()))
    if _are_predicates(*branches.values()):
        matches_any = any_of(branches.values())
        return lambda cells: cells.filter(matches_any).withColumn(
            label_col, matching_condition_names(branches)
        )

    def filter_cells(cells: DataFrame) -> DataFrame:
        labelled = _union_all(
            apply_filter(cells, branch).withColumn(label_col, F.lit(name))
            for name, branch in branches.items()
        )
        return labelled.groupBy(*cells.columns).agg(
            F.sort_array(F.collect_set(label_col)).alias(label_col)
        )

    return filter_cells


def conditional_filter(
    condition: CellFilter, then: CellFilter, otherwise: CellFilter | None = None
) -> CellFilter:
    """Apply ``then`` to store rows with a cell matching ``condition``, ``otherwise`` to the rest.

    Without ``otherwise``, unmatched rows are dropped. Matching rows are reduced to their distinct
    keys and joined back, so a very wide row is never collected into a single task.
    """

    def filter_cells(cells: DataFrame) -> DataFrame:
        matched_keys = apply_filter(cells, condition).select(*ROW_KEYS).distinct()
        if otherwise is None:
            return apply_filter(
                join_skewed(cells, matched_keys, ROW_KEYS, "semi", few_match=True), then
            )
        matched_keys = matched_keys.withColumn("_passed", F.lit(True))
        is_match = F.isnotnull("_passed")
        if _are_predicates(then, otherwise):
            flagged = join_skewed(
                cells.filter(then | otherwise), matched_keys, ROW_KEYS, "left"
            )
            return flagged.filter(F.when(is_match, then).otherwise(otherwise)).drop(
                "_passed"
            )
        flagged = join_skewed(cells, matched_keys, ROW_KEYS, "left")
        return _union_all(
            apply_filter(flagged.filter(predicate).drop("_passed"), branch)
            for predicate, branch in ((is_match, then), (~is_match, otherwise))
        )

    return filter_cells


def _are_predicates(*filters: CellFilter) -> bool:
    return all(isinstance(cell_filter, Column) for cell_filter in filters)


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _version_order_desc(cells: DataFrame) -> list[Column]:
    return [F.desc(name) for name in version_columns(cells)]
