"""DuckDB statements that state what a query returns, for testing the Spark jobs.

Each file reads views named after the corpus tables (bucket_objects,
pdf_elements, ...) and returns the same columns as the query of the same name.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
