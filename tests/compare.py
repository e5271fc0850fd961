"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("order_feed", "activity_feed", "view_feed", "products")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    if hasattr(v, "__float__"):
        return ("n", float(v))
    return ("s", str(v))


def _key(row):
    out = []
    for v in row:
        kind, val = _norm(v)
        if kind == "n":
            val = round(val, 6) if math.isfinite(val) else val
        out.append((kind, val))
    return tuple(out)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9) -> list[str]:
    """Differences between two row multisets (columns in the same order)."""
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            ku, vu = _norm(u)
            kv, vv = _norm(v)
            if ku == "n" and kv == "n":
                if not (math.isclose(vu, vv, rel_tol=rel, abs_tol=1e-9)
                        or (math.isnan(vu) and math.isnan(vv))):
                    problems.append(f"{x} != {y}")
                    break
            elif (ku, vu) != (kv, vv):
                problems.append(f"{x} != {y}")
                break
        if len(problems) > 5:
            break
    return problems
