"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file here computes the result of the job of the same name
from the tables registered as views under their own names. The test suite runs
both and compares them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in folder.iterdir() if entry.name.endswith(".sql")}
