"""Reference DuckDB SQL queries that document each job's output and are used to test it.

Each query lives in the ``sql`` directory next to the job's code and references the data
directory's tables by name. A ``$name`` placeholder expands to another query or a shared fragment,
wrapped in parentheses.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL query."""
    return sorted(path.stem for path in _PACKAGE_DIR.glob("*/sql/*.sql"))


def get_job_sql(name: str) -> str:
    """Return a job's SQL query with all placeholders expanded."""
    paths = list(_PACKAGE_DIR.glob(f"*/sql/**/{name}.sql"))
    if not paths:
        raise KeyError(f"no SQL for {name!r}")
    template = Template(paths[0].read_text(encoding="utf-8"))
    subqueries = {
        identifier: f"(\n{get_job_sql(identifier)})"
        for identifier in template.get_identifiers()
    }
    return template.substitute(subqueries)
