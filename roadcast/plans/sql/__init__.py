"""DuckDB SQL stating what some queries return, one file per query, over views named after the tables.

A line ``-- include: NAME`` is replaced by the common table expressions of
``_NAME.sql`` (shared steps such as reading the records), so each file reads
as one self-contained statement once loaded.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    lines = []
    for line in _text(name).splitlines():
        if line.startswith("-- include: "):
            lines.append(load("_" + line.split(":", 1)[1].strip()).rstrip().rstrip(","))
            lines.append(",")
        else:
            lines.append(line)
    return "\n".join(lines).replace("\n,\n", ",\n")


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql") and not p.name.startswith("_")
    )


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
