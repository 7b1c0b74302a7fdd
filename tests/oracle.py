"""Compare a Spark result with DuckDB SQL over the same stored tables."""

import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb

TABLES = ["envelopes", "locations", "provider_responses", "group_offsets"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, folder: str, sql: str):
    cols, expected = duck(folder, sql)
    got = spark_df.select(*cols).collect()
    assert rows_multiset(got) == rows_multiset(expected)
