"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_users", "shop_products", "purchases", "product_updates", "api_responses",
          "landed_files", "step_log"]


def duck_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 6)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    return v


def assert_same(spark_df, sql: str, tables_dir: str, ignore=("processing_date",), ordered=False):
    cols, rows = duck_rows(sql, tables_dir)
    keep = [c for c in cols if c in spark_df.columns and c not in ignore]
    assert keep, "no common columns"
    want = [tuple(norm(r[cols.index(c)]) for c in keep) for r in rows]
    got = [tuple(norm(r[c]) for c in keep) for r in spark_df.select(*keep).collect()]
    if not ordered:
        def key(t):
            return tuple((x is None, str(x)) for x in t)
        want, got = sorted(want, key=key), sorted(got, key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
