"""Small helpers shared by the tests: DuckDB reference runs and table writers."""

from __future__ import annotations

import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def duckdb_query(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, base_dir: str, sql: str):
    cols, want = duckdb_query(base_dir, sql)
    assert df.columns == cols
    assert rows_of(df.collect()) == rows_of(want)


def write_table(spark, base_dir: str, name: str, rows, schema: str) -> None:
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{base_dir}/{name}.parquet")
