"""DuckDB views over the tables, and comparison of rows from Spark and DuckDB."""

from __future__ import annotations

import math
import os

TABLES = ["ratings", "catalogue", "genres", "rec_requests", "published_slates", "model_runs",
          "program_windows", "opt_outs", "slate_events"]


def duck_for(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v, digits):
    import datetime as _dt
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except Exception:
            return v
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def rows_spark(df, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_duck(con, sql, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(got, want, rel=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
