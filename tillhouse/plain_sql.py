"""Reference DuckDB implementations of the queries that can be expressed in SQL.

Each statement is stored in ``sql/`` next to its query and reads a dataset's tables by name. It is
written for clarity rather than scale, and the tests validate the Spark results against it.
"""

from collections.abc import Callable
from importlib.resources import files


def read_query_sql(query: Callable) -> str:
    package = query.__module__.rpartition(".")[0]
    return (files(package) / "sql" / f"{query.__name__}.sql").read_text(
        encoding="utf-8"
    )
