"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw tables as views under their table
names and returns the query's rows; the tests compare the Spark results with
them.  They restate the cleaning rules in SQL, in a different form from the
Spark plans, as an independent check.  A file that begins with ``-- builds on: a, b``
goes on from the statements of these queries, under their names.
"""

from __future__ import annotations

from importlib import resources


BUILDS_ON = "-- builds on: "


def statement(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if not text.startswith(BUILDS_ON):
        return text
    first, rest = text.split("\n", 1)
    parts = [f"{part} AS (\n{statement(part)}\n)" for part in first.removeprefix(BUILDS_ON).split(", ")]
    return f"WITH {', '.join(parts)}\n{rest}"


def available() -> tuple[str, ...]:
    return tuple(sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")))
