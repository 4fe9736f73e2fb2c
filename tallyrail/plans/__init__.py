"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory holds the tables in :data:`tallyrail.schemas.TABLES` as ``<name>.parquet``.
Queries that write tables use a new directory under ``spark.checkpoint.dir``, or ``folder`` if
given. Additional keyword arguments override a query's default parameters.

Most queries have a DuckDB reference implementation in ``sql/<module>/<query>.sql``, and the tests
compare the two results.
"""

from collections.abc import Callable
from datetime import UTC, datetime
from importlib import resources

# Default as-of time for queries that depend on the current time.
REPORTING_TIME = datetime(2024, 4, 1, tzinfo=UTC)


def expected_sql(query: Callable) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    module_name = query.__module__.rpartition(".")[2]
    sql_file = resources.files(__name__).joinpath(
        "sql", module_name, f"{query.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
