"""Compare a Spark result with DuckDB SQL over the same raw tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["observations", "price_records", "responses", "series_catalog", "areas"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append(("f", "nan" if math.isnan(v) else f"{v:.8g}"))
        else:
            out.append(("v", repr(v)))
    return out


def _close(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, str) and isinstance(b, str) and a != b and tol > 1e-9:
        try:
            return abs(float(a.rstrip("%")) - float(b.rstrip("%"))) <= tol
        except ValueError:
            return False
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=max(tol, 1e-9))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(
    spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5, rounded_decimals: int | None = None
) -> list[str]:
    """Return a list of differences (empty when the results agree).

    With ``rounded_decimals``, numbers may differ by one unit in that place:
    a mean that is an exact decimal tie (such as 65.525) lands on either side
    of it depending on the order in which an engine sums, so two correct
    engines can round it differently.
    """
    tol = 1e-9 if rounded_decimals is None else 10.0 ** (-rounded_decimals) * 1.0001
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    right_raw = res.fetchall()
    problems = []
    if dcols != cols:
        problems.append(f"columns differ: spark {cols} duckdb {dcols}")
        return problems
    right = [tuple(_norm(v) for v in r) for r in right_raw]
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    left.sort(key=_sort_key)
    right.sort(key=_sort_key)
    for a, b in zip(left, right):
        if not _close(a, b, tol):
            problems.append(f"spark {a}\n  duckdb {b}")
            if len(problems) >= limit:
                break
    return problems
