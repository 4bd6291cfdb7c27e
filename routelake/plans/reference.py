"""Reference SQL answers for DuckDB, stored as ``<query>.sql`` beside the plans.

Each file states what a query returns over the input tables registered as
views under their own names; the test suite compares the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries with a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
