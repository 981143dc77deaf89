"""SQL twins of the datasets, written for DuckDB over the raw tables.

Each file is named after the dataset it computes and reads the raw tables as
views named after them. The test suite runs these statements with DuckDB and
compares their rows with the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Datasets that have an SQL twin."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def query_sql(name: str) -> str:
    """The SQL twin of dataset ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
