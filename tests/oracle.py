"""Run reference SQL in DuckDB over a folder of Parquet tables and compare with a Spark result."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else "nan"
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def compare(spark_df, con, sql):
    got = rows(spark_df.collect())
    cur = con.execute(sql)
    expected = rows(cur.fetchall())
    cols = [d[0] for d in cur.description]
    assert cols == spark_df.columns, (cols, spark_df.columns)
    assert got == expected
    return len(got)
