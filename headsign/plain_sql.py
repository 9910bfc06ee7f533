"""Plain SQL reference implementations of the exact queries, for documentation and testing.

Each statement is stored in the ``sql`` folder of its query's package. The statements run on DuckDB
against the tables in a data folder and favour clarity over scalability.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

DEFINITIONS = "definitions.sql"
SHARED_PACKAGE = "headsign.model"


def get_query_sql(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a query function, or None if its result is not exact."""
    package = query.__module__.rpartition(".")[0]
    if (
        not package
        or not (sql_file := files(package) / "sql" / f"{query.__name__}.sql").is_file()
    ):
        return None
    has_definitions = (files(package) / "sql" / DEFINITIONS).is_file()
    return prepend_definitions(
        sql_file.read_text(), package if has_definitions else SHARED_PACKAGE
    )


def prepend_definitions(statement: str, package: str = SHARED_PACKAGE) -> str:
    """Prepend a package's SQL definitions, such as ``silver_calls``, to a statement."""
    definitions = (files(package) / "sql" / DEFINITIONS).read_text()
    return f"{definitions}SELECT * FROM (\n{statement}\n)"
