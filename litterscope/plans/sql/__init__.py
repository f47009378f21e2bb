"""Brute-force SQL statements of what some jobs return, for checking them with DuckDB.

Each ``<job>.sql`` reads the raw tables registered as views under their own
names.  A statement may embed another one as ``@name@``.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"@(\w+)@", lambda m: load(m.group(1)), text)


def all_statements() -> dict[str, str]:
    return {n: load(n) for n in names()}
