"""Reference SQL for job results. Tests run it in DuckDB over views of the inputs and compare it with job output.

The queries favor clarity over scalability and share no code with the jobs.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

# Definitions shared by all queries: envelopes, rules, writes, cells and so on.
_TERMS_PATH = Path(__file__).with_name("terms.sql")


def _spec_path(job: Callable, name: str | None = None) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")


def has_sql_spec(job: Callable) -> bool:
    return _spec_path(job).exists()


def load_sql_spec(job: Callable, name: str | None = None) -> str:
    """Load ``<name>.sql`` (default: the job's name) from the job's directory and prepend the shared definitions."""
    shared_sql, query = (
        path.read_text(encoding="utf-8")
        for path in (_TERMS_PATH, _spec_path(job, name))
    )
    return f"{shared_sql}\nSELECT * FROM (\n{query}\n)"
