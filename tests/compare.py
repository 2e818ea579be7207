"""Compare a Spark DataFrame with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ["order_messages", "click_messages", "seller_feed", "product_feed", "metric_samples", "audit_logs",
              "erasure_requests", "purge_audit"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the raw tables; ORACLE_TZ picks the session zone (the SQL must not depend on it)."""
    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{os.environ.get("ORACLE_TZ", "UTC")}'")
    for t in RAW_TABLES:
        path = os.path.join(data, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def _key(r):
    return tuple((x is None, repr(x)) for x in r)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def _without_floats(r):
    return tuple((x is None, "" if isinstance(x, float) else repr(x)) for x in r)


def _pairs_close(a: list[tuple], b: list[tuple]) -> bool:
    if len(a) != len(b):
        return False
    sa = sorted(a, key=lambda r: (_without_floats(r), _key(r)))
    sb = sorted(b, key=lambda r: (_without_floats(r), _key(r)))
    return all(_close(x, y) for x, y in zip(sa, sb))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty when both are the same multiset of rows (floats compared with tolerance)."""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    if not only_a and not only_b:
        return ""
    if _pairs_close(only_a, only_b):
        return ""
    only_a.sort(key=_key)
    only_b.sort(key=_key)
    return (f"rows {len(a)} vs {len(b)}; only in spark ({len(only_a)}): {only_a[:limit]}\n"
            f"only in sql ({len(only_b)}): {only_b[:limit]}")
