"""Reference SQL (DuckDB dialect) stating what each batch job returns.

Each ``<job>.sql`` is one statement over views named like the input tables.
Shared parsing steps live in fragments and are pulled in with
``${include:fragment(key=value,...)}``. The tests run these statements in
DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\$\{include:(\w+)(?:\(([^)]*)\))?\}")


def _expand(text: str) -> str:
    def repl(m: re.Match) -> str:
        params = {}
        if m.group(2):
            for pair in m.group(2).split(";"):
                k, v = pair.split("=", 1)
                params[k.strip()] = v.strip()
        fragment = (HERE / f"{m.group(1)}.sql").read_text()
        return _expand(Template(fragment).safe_substitute(params))

    return _INCLUDE.sub(repl, text)


def reference_sql(name: str) -> str:
    """The expanded SQL statement of a job."""
    return _expand((HERE / f"{name}.sql").read_text()).strip().rstrip(";")


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
