"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["raw_data", "raw_data_ch", "sale_stream", "csv_lines"]


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def normalise(rows, columns=None, names=None):
    idx = None
    if columns is not None and names is not None:
        idx = [names.index(c) for c in columns]
    out = []
    for r in rows:
        vals = [r[i] for i in idx] if idx is not None else list(r)
        out.append(tuple(_norm(v) for v in vals))
    return sorted(out, key=_key)


def assert_same_rows(spark_df, base_dir: str, sql: str, ignore: tuple[str, ...] = ()):
    names, expected = duck(base_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in names], (spark_df.columns, names)
    keep = [c for c in names if c not in ignore]
    got = normalise([tuple(r) for r in spark_df.collect()], keep, list(spark_df.columns))
    exp = normalise(expected, keep, names)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
