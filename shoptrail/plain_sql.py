"""Reference SQL queries that define each job's expected output.

The `<job>.sql` file next to a job's module expresses the job with its default parameters in DuckDB SQL, without
optimizing for scale. Tests compare each job's output against its query.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# Shared CTEs available to every query.
_DEFINITIONS = (
    ("shoptrail.functions", "decoded_logs.sql"),
    ("shoptrail.plans.tasks", "task_rows.sql"),
)


def _statement_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def has_plain_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Sampling, sketch and ML jobs have no fixed result to compare."""
    return _statement_file(job).is_file()


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs to `query` so it depends only on the raw tables."""
    ctes = ",\n".join(
        (files(package) / name).read_text("utf-8").strip()
        for package, name in _DEFINITIONS
    )
    return f"WITH\n{ctes}\nSELECT * FROM (\n{query}\n)"


def plain_sql(job: Callable) -> str:
    """Return the job's reference query, which expects the input tables to be registered by name."""
    return with_definitions(_statement_file(job).read_text("utf-8"))
