"""Helpers for combining conditions and reusing intermediate values within an expression."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.filter(names.cast("array<string>"), lambda name: name.isNotNull())


def case_when(selector: Column, cases: Mapping[str, Column]) -> Column:
    """Return the value in ``cases`` whose key equals ``selector``, or null if none matches."""
    return F.coalesce(
        *(F.when(selector == name, value) for name, value in cases.items())
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: body(x))[0]
