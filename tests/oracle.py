"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if not isinstance(v, (int, float)) else (1, f"{v:+.6e}") for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_matches(df, base_dir: str, sql: str, key: list[str] | None = None, rel=1e-9, abs_=1e-9):
    cols, drows = duck_rows(base_dir, sql)
    srows = df.select(*cols).collect()
    s = [tuple(_norm(v) for v in r) for r in srows]
    d = [tuple(_norm(v) for v in r) for r in drows]
    assert len(s) == len(d), f"row count {len(s)} (spark) != {len(d)} (duckdb)"
    if key:
        idx = [cols.index(k) for k in key]
        s.sort(key=lambda r: _key([r[i] for i in idx]))
        d.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        s.sort(key=_key)
        d.sort(key=_key)
    bad = [(x, y) for x, y in zip(s, d) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} duckdb={bad[0][1]}"
