"""DuckDB SQL that states what a job returns, kept beside the operators.

Each ``<job>.sql`` file computes the result of the job of the same name over
the tables registered as views under their table names.  The test suite runs
them in DuckDB and compares with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("costlens.operators", "costlens.plans")


def job_sql(name: str) -> str | None:
    """SQL text of ``name``, or None when the job has no SQL statement of its result."""
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath("sql", f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def all_job_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for pkg in _PACKAGES:
        d = resources.files(pkg).joinpath("sql")
        if not d.is_dir():
            continue
        for f in d.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text()
    return out
