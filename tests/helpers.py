"""Comparing results with DuckDB and with rows worked out in Python."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb

# Sums of doubles differ in their last bits with the order of adding.
TOLERANCE = 1e-9


def connect(data_dir):
    """A DuckDB connection with a view for each table of a data folder."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS FROM read_parquet('{files}')")
    return connection


def sql_rows(statement, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_matches_sql(result, statement, data_dir):
    """A DataFrame has the statement's column names, types and rows, in any order of rows."""
    with connect(data_dir) as connection:
        collected = connection.from_arrow(result.toArrow())
        columns = (
            (
                f"make_timestamp(epoch_us({name})) AS {name}"
                if kind == "timestamp"
                else name
            )
            for name, kind in result.dtypes
        )
        found = collected.select(", ".join(columns))
        wanted = connection.sql(statement)
        assert found.columns == wanted.columns
        assert list(map(str, found.types)) == list(map(str, wanted.types))

        doubles = [name for name, kind in result.dtypes if kind == "double"]
        exact = [name for name in result.columns if name not in doubles]
        found.order(", ".join(exact + doubles)).to_table("found")
        wanted.order(", ".join(exact + doubles)).to_table("wanted")
        differences = [f"f.{name} IS DISTINCT FROM w.{name}" for name in exact] + [
            f"""f.{name} IS DISTINCT FROM w.{name} AND NOT coalesce(
                abs(f.{name} - w.{name}) <= {TOLERANCE} * greatest(abs(w.{name}), 1), false)"""
            for name in doubles
        ]
        pairs = "SELECT f, w FROM found f POSITIONAL JOIN wanted w"
        first = connection.sql(
            f"{pairs} WHERE {' OR '.join(differences)} LIMIT 1"
        ).fetchall()
        assert not first, "found {}, wanted {}".format(*first[0])
        assert len(connection.table("found")) == len(connection.table("wanted"))


def assert_same_rows(found, wanted):
    """Two bags of rows are equal, but for the last bits of their floating-point numbers."""
    found, wanted = (
        sorted(map(_normalize_value, rows), key=_row_sort_key)
        for rows in (found, wanted)
    )
    for left, right in zip(found, wanted, strict=False):
        assert _are_close(left, right), f"found {left}, wanted {right}"
    assert len(found) == len(wanted)


def collect_sorted_rows(frame, *columns):
    """A DataFrame's rows as tuples, in a fixed order."""
    selected = frame.select(*columns) if columns else frame
    return sorted(map(_normalize_value, selected.collect()), key=_row_sort_key)


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    """Exact values decide first, so that rounding can't put equal rows in different places."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, _to_sortable(value)) for value in values]


def _to_sortable(value):
    if isinstance(value, dict):
        return repr(sorted((key, _to_sortable(item)) for key, item in value.items()))
    return repr(value) if value is None or isinstance(value, list | tuple) else value


def _are_close(left, right):
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_are_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return left == right
