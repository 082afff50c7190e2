"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == int(f) and abs(f) < 1e15:
            return int(f)
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.5g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(x, y) -> bool:
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _sort_key(row):
    return tuple("" if v is None else str(_coarse(v)) for v in row)


def _tolerant_equal(a: Counter, b: Counter) -> bool:
    """Pair rows after sorting on coarsened values, then compare with a relative tolerance."""
    if sum(a.values()) != sum(b.values()):
        return False
    ra = sorted(a.elements(), key=_sort_key)
    rb = sorted(b.elements(), key=_sort_key)
    return all(_close(x, y) for x, y in zip(ra, rb))


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Rows present on one side only (up to ``limit`` each); empty when equal.

    Values are compared at 9 significant digits; when that differs only by a
    value sitting on a digit boundary, rows are paired and compared with a
    relative tolerance of 1e-9.
    """
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b or _tolerant_equal(a, b):
        return []
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return [f"spark only: {r}" for r in only_a] + [f"duckdb only: {r}" for r in only_b]


def duck_connection(data_dir: str):
    import duckdb
    con = duckdb.connect()
    for t in ("invoice_lines", "legacy_invoice_lines", "segment_rules", "segment_playbook",
              "sunset_schedule"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
