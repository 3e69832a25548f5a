"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

import duckdb

TABLES = ("mci_incidents", "incident_feed", "hex_week_panel", "layer_features", "segments")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(df, folder: str, sql: str, digits: int = 9) -> None:
    """The Spark frame and the statement give the same columns and the same multiset of rows."""
    names, expected = duckdb_rows(folder, sql)
    assert df.columns == names, (df.columns, names)
    got = normalized([tuple(r) for r in df.collect()], digits)
    want = normalized(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
