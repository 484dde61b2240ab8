"""Result comparison helpers shared by the tests: multiset equality with float tolerance."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("api_responses", "raw_rows", "gazetteer", "lookup_attempts", "enriched_batches", "city_dim",
          "museum_fact", "place_rules", "lookup_keys")


def data_dir(scale: str) -> str:
    """The folder of one scale below TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, oracle_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = normalized(spark_rows), normalized(oracle_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [f"row counts differ: spark {len(a)} vs oracle {len(b)}",
                f"only spark: {sorted(sa - sb, key=_key)[:limit]}", f"only oracle: {sorted(sb - sa, key=_key)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if not close(x, y):
            out.append(f"spark {x} != oracle {y}")
            if len(out) >= limit:
                break
    return out
