"""Single and bulk lookups of customer payments by type and time range in any bulk layout.

A store row's customer, time and type are read from its row key if the layout includes them, and
from its latest cells otherwise. Values match literally, and time ranges are inclusive and compared
bytewise.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrail.functions.logic import any_of
from tallyrail.functions.numbers import decimal_value
from tallyrail.functions.times import KEY_TIME_PATTERN, format_key_time, parse_utc
from tallyrail.layouts import (
    AMOUNT,
    BY_ID,
    BY_TRANSACTION,
    CURRENCY,
    KEY_COLUMN_CELLS,
    KEY_SEPARATOR,
    PAYMENT_TYPE,
    STATUS,
    Layout,
)
from tallyrail.operators.cell_filters import Range, key_in
from tallyrail.operators.joins import join_skewed
from tallyrail.operators.partitioning import expand_range
from tallyrail.operators.ranking import with_running_totals
from tallyrail.operators.store_rows import (
    ROW_KEYS,
    current_rows,
    filter_by_layout,
    is_column,
    with_key_columns,
)
from tallyrail.schemas import CELL_COLUMNS

_REQUEST_FIELDS = ("query_type", "customer_id", "start_date", "end_date")
_LOOKUP_KEYS = ["layout", "customer_id", "_type"]
_AFTER_SEPARATOR = chr(ord(KEY_SEPARATOR) + 1)


def validate_requests(requests: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add an ``outcome`` column: ``missing_field``, ``bad_date``, ``bad_query_type`` or ``ok``."""
    has_invalid_date = any_of(
        parse_utc(F.col(name), KEY_TIME_PATTERN).isNull()
        for name in ("start_date", "end_date")
    )
    outcome = (
        F.when(any_of(map(F.isnull, _REQUEST_FIELDS)), "missing_field")
        .when(has_invalid_date, "bad_date")
        .when(F.col("query_type").isin(*(layout.name for layout in layouts)), "ok")
        .otherwise("bad_query_type")
    )
    return requests.withColumn("outcome", outcome)


def filter_valid_requests(requests: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the requests that pass validation for the given layouts."""
    return validate_requests(requests, layouts).filter("outcome = 'ok'").drop("outcome")


def build_row_index(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return ``customer_id``, ``time_text``, ``payment_type`` and ``cell_count`` per store row."""

    def build_layout_index(layout: Layout) -> DataFrame:
        cell_count = F.count("*").alias("cell_count")
        rows = current_rows(
            filter_by_layout(cells, layout), _non_key_cells(layout), cell_count
        )
        keyed_rows = (
            with_key_columns(rows, layout) if len(layout.key_columns) > 1 else rows
        )
        return keyed_rows.selectExpr(*ROW_KEYS, *KEY_COLUMN_CELLS, "cell_count")

    return reduce(lambda acc, df: acc.union(df), map(build_layout_index, layouts))


def match_requests(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Range-join entries to valid requests, returning one row per match with its ``request_id``.

    Entries need ``layout``, ``row_key``, ``customer_id``, ``time_text`` and ``payment_type``.
    Entries with unrequested lookup keys are dropped, and the rest are sorted and numbered together
    with the request boundaries. Each request then maps to a range of row numbers, which serve as
    the join key. Cost scales with input and output size, even if all rows belong to one customer.
    """
    boundaries = _request_boundaries(requests)
    candidates = join_skewed(
        _expand_with_wildcard_type(entries),
        boundaries.select(*_LOOKUP_KEYS).distinct(),
        _LOOKUP_KEYS,
        "semi",
        nulls_match=True,
    )
    numbered = with_running_totals(
        candidates.unionByName(boundaries, allowMissingColumns=True),
        group=[],
        order=[*_LOOKUP_KEYS, "time_text", "side", "row_key", "request_id"],
        running={"_number": F.expr("int(side = 0)")},
    )
    match_ranges = (
        numbered.filter("side != 0")
        .groupBy("request_id", *_LOOKUP_KEYS, "start_date", "end_date")
        .agg(
            (F.min("_number") + 1).alias("start"),
            (F.max("_number") + 1).alias("stop"),
            F.count_if(F.col("side") == 1).cast("int").alias("copies"),
        )
    )
    match_positions = expand_range(
        match_ranges.select("request_id", "copies", "start", "stop"),
        F.col("start"),
        F.col("stop"),
        "_number",
    )
    return match_positions.join(
        numbered.filter("side = 0").drop("request_id"), "_number"
    ).selectExpr(
        "explode(array_repeat(request_id, copies)) AS request_id", *entries.columns
    )


def prune_cells_for_requests(
    requests: DataFrame, cells: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Filter each layout's cells to the overall row key range that the requests could match.

    The range is pushed down to the scan for layouts whose key starts with the customer or time.
    """
    prefix_templates = {
        layout: template
        for layout in layouts
        if (template := _key_prefix_sql(layout)) is not None
    }
    bound_exprs = [
        F.expr(
            f"{agg_func}({template.format(time_col)}) FILTER (WHERE query_type = '{layout.name}')"
        )
        for layout, template in prefix_templates.items()
        for agg_func, time_col in (("min", "start_date"), ("max", "end_date"))
    ]
    bounds = iter(requests.agg(*bound_exprs).first() if bound_exprs else ())
    key_ranges = {
        layout: Range(next(bounds), (next(bounds) or "") + _AFTER_SEPARATOR)
        for layout in prefix_templates
    }
    range_predicates = (
        (F.col("layout") == layout.name) & key_in(key_ranges.get(layout, Range()))
        for layout in layouts
    )
    return filter_by_layout(cells, *layouts).filter(any_of(range_predicates))


def lookup_cells(
    requests: DataFrame, cells: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return all cells of the store rows matching each valid request, with its ``request_id``."""
    valid_requests = filter_valid_requests(requests, layouts)
    pruned_cells = prune_cells_for_requests(valid_requests, cells, layouts)
    matched_rows = match_requests(
        valid_requests, build_row_index(pruned_cells, layouts).drop("cell_count")
    )
    matched_cells = join_skewed(
        pruned_cells,
        matched_rows.select("request_id", *ROW_KEYS),
        ROW_KEYS,
        few_match=True,
    )
    return matched_cells.selectExpr("request_id", *CELL_COLUMNS)


def answer_with_states(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the current type, amount and status of payments matching by-transaction requests."""
    state_columns = {"payment_type": PAYMENT_TYPE, "amount": AMOUNT, "status": STATUS}
    state_cells = filter_by_layout(cells, BY_TRANSACTION).filter(
        is_column(*state_columns.values())
    )
    entries = with_key_columns(current_rows(state_cells, state_columns), BY_TRANSACTION)
    matches = match_requests(filter_valid_requests(requests, [BY_TRANSACTION]), entries)
    return matches.withColumn("amount", decimal_value(F.col("amount"))).select(
        "request_id", "row_key", "transaction_id", *state_columns
    )


def lookup_type_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return only the payment type cell versions that match each by-transaction request."""
    entries = with_key_columns(cells.filter(is_column(PAYMENT_TYPE)), BY_TRANSACTION)
    matches = match_requests(
        filter_valid_requests(requests, [BY_TRANSACTION]),
        entries.withColumn("payment_type", F.col("cell_value")),
    )
    return matches.select(
        "request_id", "row_key", "transaction_id", "cell_value", "ts_micros"
    )


def count_matches(requests: DataFrame, row_index: DataFrame) -> DataFrame:
    """Count ``matched_rows`` and ``matched_cells`` per valid request without enumerating matches.

    Request boundaries are sorted together with the customer's rows, and each count is the
    difference between the running totals at the two boundaries. A skewed customer therefore costs
    the sum of its requests and rows, not their product. Requests that cannot match may be omitted.
    """
    entries = _expand_with_wildcard_type(row_index).select(
        *_LOOKUP_KEYS, "time_text", "side", "cell_count"
    )
    boundaries = _request_boundaries(requests).drop("start_date", "end_date")
    running_totals = with_running_totals(
        entries.unionByName(boundaries, allowMissingColumns=True),
        group=_LOOKUP_KEYS,
        order=["time_text", "side", "request_id"],
        running={"rows": F.expr("int(side = 0)"), "cells": F.zeroifnull("cell_count")},
    )
    count_exprs = (
        F.expr(f"sum(side * {name}) AS matched_{name}") for name in ("rows", "cells")
    )
    return running_totals.filter("side != 0").groupBy("request_id").agg(*count_exprs)


def request_outcomes(
    requests: DataFrame, cells: DataFrame, layouts: Sequence[Layout]
) -> DataFrame:
    """Return each request's ``outcome`` and, if it is valid, its matched row and cell counts."""
    match_counts = count_matches(
        filter_valid_requests(requests, layouts), build_row_index(cells, layouts)
    )
    return (
        validate_requests(requests, layouts)
        .join(match_counts, "request_id", "left")
        .selectExpr(
            "request_id",
            "outcome",
            "if(outcome = 'ok', coalesce(matched_rows, 0), NULL) AS matched_rows",
            "if(outcome = 'ok', coalesce(matched_cells, 0), NULL) AS matched_cells",
        )
    )


def lookup_batch_states(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the current state for each distinct ID in each batch request."""
    requested_ids = _batch_ids(requests)
    row_keys = requested_ids.select("row_key").distinct()
    matched_cells = join_skewed(
        filter_by_layout(cells, BY_ID), row_keys, ["row_key"], "semi", few_match=True
    )
    current_states = current_rows(
        matched_cells,
        {"status": STATUS, "amount": AMOUNT, "currency": CURRENCY},
        F.count("*").alias("cell_count"),
    )
    return join_skewed(requested_ids, current_states, ["row_key"], "left").select(
        "request_id",
        F.col("row_key").alias("transaction_id"),
        F.isnotnull("cell_count").alias("found"),
        F.coalesce("cell_count", F.lit(0)).alias("cell_count"),
        "status",
        decimal_value(F.col("amount")).alias("amount"),
        "currency",
    )


def lookup_batch_cells(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return all cells of the payments listed in each batch request, with its ``request_id``."""
    requested_ids = _batch_ids(requests)
    matched_cells = join_skewed(
        filter_by_layout(cells, BY_ID), requested_ids, ["row_key"], few_match=True
    )
    return matched_cells.selectExpr(
        "request_id", "row_key AS transaction_id", *CELL_COLUMNS[2:]
    )


def scan_customer_transactions(
    cells: DataFrame,
    layout: Layout,
    customer_id: str,
    start: datetime = datetime.min,
    end: datetime = datetime.max,
    payment_types: Sequence[str] = (),
) -> DataFrame:
    """Return all cells of a customer's payments in a time range, optionally filtered by type.

    If the layout's key starts with the customer or time, only the relevant key range is scanned.
    """
    start_text, end_text = (format_key_time(timestamp) for timestamp in (start, end))
    scanned_cells = filter_by_layout(cells, layout).filter(
        key_in(_key_range(layout, customer_id, start_text, end_text))
    )
    is_match = (F.col("customer_id") == customer_id) & _matches_time_and_type(
        F.lit(start_text),
        F.lit(end_text),
        F.lit(list(payment_types)).cast("array<string>"),
    )
    if not _non_key_cells(layout):
        return (
            with_key_columns(scanned_cells, layout)
            .filter(is_match)
            .select(*cells.columns)
        )
    matches = build_row_index(scanned_cells, [layout]).filter(is_match)
    return join_skewed(
        scanned_cells, matches.select(*ROW_KEYS), ROW_KEYS, "semi", few_match=True
    )


def _key_range(
    layout: Layout, customer_id: str, start_text: str, end_text: str
) -> Range:
    """Return a range covering all matching row keys, ending just past those for ``end_text``."""
    upper_bound = end_text + _AFTER_SEPARATOR
    if layout.key_columns[0] == "time_text":
        return Range(start_text, upper_bound)
    if layout.key_columns[:2] == ["customer_id", "time_text"]:
        prefix = customer_id + KEY_SEPARATOR
        return Range(prefix + start_text, prefix + upper_bound)
    return Range()


def _non_key_cells(layout: Layout) -> dict:
    return {
        name: cell
        for name, cell in KEY_COLUMN_CELLS.items()
        if name not in layout.key_columns
    }


def _key_prefix_sql(layout: Layout) -> str | None:
    """Return SQL for a request's row key prefix, if any, with a placeholder for the time column."""
    if layout.key_columns[0] == "time_text":
        return "{}"
    if layout.key_columns[:2] == ["customer_id", "time_text"]:
        return f"concat(customer_id, '{KEY_SEPARATOR}', {{}})"
    return None


def _expand_with_wildcard_type(entries: DataFrame) -> DataFrame:
    """Emit each entry with its own ``_type`` and with null, the wildcard for any type."""
    lookup_type = F.expr("explode(array_distinct(array(payment_type, NULL)))")
    return entries.withColumn("_type", lookup_type).withColumn("side", F.lit(0))


def _request_boundaries(requests: DataFrame) -> DataFrame:
    """Emit boundary rows per request and ``_type`` that sort just before and after its matches."""
    return requests.filter("start_date <= end_date").selectExpr(
        "request_id",
        "query_type AS layout",
        *_REQUEST_FIELDS[1:],
        """explode(if(
            array_size(transaction_types) > 0,
            array_distinct(array_compact(transaction_types)),
            array(NULL)
        )) AS _type""",
        "stack(2, start_date, -1, end_date, 1) AS (time_text, side)",
    )


def _batch_ids(requests: DataFrame) -> DataFrame:
    return requests.filter("query_type = 'batch'").selectExpr(
        "request_id",
        "explode(array_distinct(array_compact(transaction_ids))) AS row_key",
    )


def _matches_time_and_type(
    start_text: Column, end_text: Column, payment_types: Column
) -> Column:
    allows_any_type = F.coalesce(F.array_size(payment_types), F.lit(0)) == 0
    return F.col("time_text").between(start_text, end_text) & (
        allows_any_type | F.array_contains(payment_types, F.col("payment_type"))
    )
