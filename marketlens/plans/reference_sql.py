"""Reference SQL of the jobs, for checking them in another engine.

Each ``<job>.sql`` file beside this module states in plain SQL (DuckDB
dialect, over the input tables registered as views under their own names)
what one job returns. A file may name other jobs as if they were tables;
``reference_sql`` inlines them as common table expressions in dependency
order, so every returned statement runs on the input tables alone.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_COMMENT = re.compile(r"--[^\n]*")


@cache
def _sources() -> dict[str, str]:
    files = resources.files(__package__)
    return {entry.name[:-4]: entry.read_text(encoding="utf-8")
            for entry in files.iterdir() if entry.name.endswith(".sql")}


def available() -> list[str]:
    """Names of all jobs with reference SQL."""
    return sorted(_sources())


def _body(name: str) -> str:
    return _COMMENT.sub("", _sources()[name]).strip().rstrip(";")


def _dependencies(name: str) -> list[str]:
    body = _body(name)
    return [other for other in _sources()
            if other != name and re.search(rf"\b{re.escape(other)}\b", body)]


def reference_sql(name: str) -> str:
    """A self-contained statement for job ``name``."""
    order: list[str] = []

    def visit(node: str, path: tuple[str, ...]) -> None:
        if node in path:
            raise ValueError(f"cyclic reference SQL: {' -> '.join(path + (node,))}")
        for dep in _dependencies(node):
            visit(dep, path + (node,))
        if node not in order:
            order.append(node)

    visit(name, ())
    ctes = [f"{dep} AS (\n{_body(dep)}\n)" for dep in order[:-1]]
    body = _body(name)
    if ctes and body[:4].upper() == "WITH":
        body = f"SELECT * FROM (\n{body}\n) AS result"
    return f"WITH {', '.join(ctes)}\n{body}" if ctes else body
