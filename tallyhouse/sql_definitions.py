"""Independent reference definitions of job results, as DuckDB queries over the input tables.

Each query is stored in the `sql` directory next to its job and may use the relations in `sql/relations.sql`.
A query named after a job defines that job's full result. The others compute the exact values that
tests use to evaluate estimates and models.
"""

from collections.abc import Callable
from importlib import resources


def get_sql_definition(job: Callable) -> str | None:
    """Return the reference query for a job with default arguments, or None if it has no SQL equivalent."""
    try:
        return load_job_sql(job, job.__name__)
    except FileNotFoundError:
        return None


def load_job_sql(job: Callable, name: str) -> str:
    """Load a query from the job's `sql` directory and prepend the shared relations."""
    return prepend_shared_relations(
        _read_sql_file(job.__module__.rpartition(".")[0], name)
    )


def prepend_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions to a query."""
    return f"{_read_sql_file(__package__, 'relations')}SELECT * FROM (\n{query})"


def _read_sql_file(package: str, name: str) -> str:
    return (resources.files(package) / "sql" / f"{name}.sql").read_text("utf-8")
