"""Compare a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("posts", "replies", "gazetteer", "term_lists", "lexicon", "annotations", "app_log",
          "quality_runs", "snapshots")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_cell(x) for x in v)
    return v


def rows_of(records, columns):
    return sorted((tuple(_cell(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df, columns):
    return rows_of([r.asDict(recursive=False) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return rows_of([dict(zip(names, r)) for r in res.fetchall()], columns)
