"""Comparing a job's DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_frame(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (2, f"{float(v):.6g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat())
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (5, str(v))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, folder: str, sql: str, rel: float = 1e-9, columns: bool = True):
    """The job's rows equal the SQL's rows as multisets, doubles within ``rel``."""
    ocols, orows = duckdb_frame(folder, sql)
    if columns:
        assert df.columns == ocols, (df.columns, ocols)
    mine = sorted((tuple(_norm(x) for x in r) for r in df.collect()),
                  key=lambda r: tuple(_key(x) for x in r))
    theirs = sorted((tuple(_norm(x) for x in r) for r in orows),
                    key=lambda r: tuple(_key(x) for x in r))
    assert len(mine) == len(theirs), (len(mine), len(theirs))
    bad = [(a, b) for a, b in zip(mine, theirs) if not _close(a, b, rel)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
