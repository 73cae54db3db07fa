"""Compare a Spark result with DuckDB reference SQL over the same Parquet folder.

Rows are normalised (arrays to tuples, timestamps to naive UTC, numbers to
int/float) and compared as sorted multisets. Results are small test tables.
"""

from __future__ import annotations

import datetime as dt
import math

import decimal

__all__ = ["duckdb_rows", "spark_rows", "diff", "RAW_TABLES"]

RAW_TABLES = ("table_lineage", "jobs", "pipelines", "job_run_timeline", "pipeline_update_timeline")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def duckdb_rows(folder: str, sql: str, columns: list[str] | None = None):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return cols, _sorted([tuple(_norm(r[i]) for i in idx) for r in cur.fetchall()])


def spark_rows(df, columns: list[str] | None = None):
    cols = columns or df.columns
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        out.append(tuple(_norm(d[c]) for c in cols))
    return cols, _sorted(out)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [r for r in a if repr(r) not in sb][:limit]
    only_b = [r for r in b if repr(r) not in sa][:limit]
    return f"spark-only: {only_a}\nsql-only: {only_b}"
