"""Reference SQL (DuckDB dialect) stating what several analyses return.

Each ``<analysis>.sql`` file reads the raw tables as views named after them
and computes the same result as the analysis of that name, written as the
literal joins and aggregates.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
