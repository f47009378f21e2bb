"""Row-set comparison with a tolerance for floating point values."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "campaign",
    "trajectory_point",
    "trash",
    "volunteer",
    "trash_type",
    "river",
    "segment",
    "municipality",
    "department",
    "admin_state",
    "country",
    "coastline",
]


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def assert_same_rows(got: list[dict], want: list[dict], key: list[str], cols: list[str], rel=1e-9, abs_tol=1e-6):
    gk = {tuple(r[k] for k in key): r for r in got}
    wk = {tuple(r[k] for k in key): r for r in want}
    assert len(gk) == len(got), "duplicate keys in job output"
    missing = set(wk) - set(gk)
    extra = set(gk) - set(wk)
    assert not missing and not extra, f"missing={list(missing)[:5]} extra={list(extra)[:5]}"
    bad = []
    for k, w in wk.items():
        g = gk[k]
        for c in cols:
            if not _close(g[c], w[c], rel, abs_tol):
                bad.append((k, c, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
