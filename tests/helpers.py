import datetime
import decimal
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_rows(a, b, rel=1e-9, abs_tol=1e-6):
    """Compare two row lists as multisets, numbers within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in a), key=lambda r: tuple(str(x) for x in r))
    b = sorted((tuple(_norm(v) for v in r) for r in b), key=lambda r: tuple(str(x) for x in r))
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"width {x} vs {y}"
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
