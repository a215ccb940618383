"""Load the DuckDB query equivalent to a job run with its default parameters."""

import inspect
from pathlib import Path

from cuadre.parameters import Job


def load_equivalent_sql(job: Job, name: str | None = None) -> str | None:
    """Read ``<name>.sql`` (default: the job name) next to the job's module; None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
