"""Reference SQL of the jobs, for checking them against another engine (DuckDB).

Each ``<name>.sql`` file beside this module states what one job returns. It reads the
input tables, or other reference models by their file name. ``composed(name)``
inlines the models a file reads, recursively and in dependency order, as common
table expressions, so that the result reads the input tables only.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def sql_text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _reads(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", sql_text(name))
    return [m for m in available() if m != name and re.search(rf"\b{m}\b", text)]


def dependencies(name: str) -> list[str]:
    """Models read by ``name``, directly or indirectly, each after the models it reads."""
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        for dep in _reads(n):
            if dep in path:
                raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (dep,))}")
            if dep not in order:
                visit(dep, path + (dep,))
                order.append(dep)

    visit(name, (name,))
    return order


def composed(name: str) -> str:
    deps = dependencies(name)
    if not deps:
        return sql_text(name)
    ctes = ",\n".join(f"{d} AS (\n{sql_text(d)}\n)" for d in deps)
    body = sql_text(name)
    lead = re.match(r"(?:\s*--[^\n]*\n)*\s*WITH\s", body, flags=re.IGNORECASE)
    if lead:
        return f"WITH {ctes},\n{body[lead.end():]}"
    return f"WITH {ctes}\n{body}"
