"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["cell_towers", "speed_tiles", "speed_tiles_q2", "cell_dump", "api_pages", "layer_files", "study_regions"]


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    """Order of rows: values that must agree exactly come before floats, which may differ in their last digits."""
    floats = [v for v in row if isinstance(v, float)]
    return ([(v is None, str(v)) for v in row if not isinstance(v, float)], [round(v, 3) for v in floats], floats)


def same_value(a, b) -> bool:
    """Equal, with floats (also inside lists) equal to a millionth or nine digits."""
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(same_value, a, b))
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) or a != a and b != b
    return a == b


def same_rows(spark_rows, sql_rows) -> tuple[bool, list, list]:
    got = sorted((tuple(norm(x) for x in r) for r in spark_rows), key=_key)
    want = sorted((tuple(norm(x) for x in r) for r in sql_rows), key=_key)
    differing = [(a, b) for a, b in zip(got, want) if not same_value(a, b)]
    return not differing and len(got) == len(want), [a for a, _ in differing[:5]], [b for _, b in differing[:5]]
