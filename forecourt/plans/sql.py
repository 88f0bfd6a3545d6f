"""DuckDB SQL reference implementations of the queries, run against views named after the input tables.

Each statement is stored next to its query as ``<name>.sql`` and may use the CTEs in ``shared_tables.sql``, such as
``prices``. The statements favor readability over speed and share no code with the Spark jobs, so the two
implementations cross-check each other.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable

from forecourt.plans.registry import QUERIES


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return [name for name in QUERIES if _get_sql_file(name).is_file()]


def load_statement(query_name: str) -> str:
    """Load the full SQL statement for a query, including the shared CTEs."""
    shared_ctes = files(__package__).joinpath("shared_tables.sql").read_text("utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{_get_sql_file(query_name).read_text('utf-8')}\n)"


def _get_sql_file(query_name: str) -> Traversable:
    return files(QUERIES[query_name].__module__).joinpath(f"{query_name}.sql")
