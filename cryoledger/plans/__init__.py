"""The curation, lookup, inventory, data-quality and report jobs, as DataFrame plans.

Beside the modules, ``<job>.sql`` states in DuckDB SQL what a job returns, over the raw tables
registered as views under their own names. The test suite compares each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Jobs that have a SQL statement of their result."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
