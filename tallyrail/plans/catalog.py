"""Registry of all queries, used to run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyrail.plans import (
    customers,
    lookups,
    messages,
    run_logs,
    store_jobs,
    store_reports,
    store_scans,
    streams,
    warehouse,
)

_MODULES = (
    streams,
    messages,
    warehouse,
    store_jobs,
    store_scans,
    store_reports,
    lookups,
    run_logs,
    customers,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
