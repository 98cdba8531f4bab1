"""Reference SQL implementations of the jobs.

The statements live in each package's ``sql`` folder, use the DuckDB dialect, and query views named
after the source tables. They favor readability over scalability and share no code with the jobs,
so they can independently validate results on a small extract.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statement(name: str) -> str:
    """Return the contents of ``<name>.sql`` from whichever package contains it."""
    return _files()[name].read_text(encoding="utf-8")


def list_statement_names() -> set[str]:
    return set(_files())


@cache
def _files() -> dict[str, Traversable]:
    folders = (package / "sql" for package in files("chartveil").iterdir())
    sql_files = (
        file for folder in folders if folder.is_dir() for file in folder.iterdir()
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}
