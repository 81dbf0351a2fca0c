"""Helpers comparing Spark results with DuckDB over the same feed tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
from decimal import Decimal

import duckdb

from snowmart.plans.sql import reference_sql


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


# DuckDB type names and the Spark types they correspond to.
SPARK_TYPE_OF = {"VARCHAR": "string", "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double",
                 "DATE": "date", "TIMESTAMP": "timestamp_ntz", "BOOLEAN": "boolean",
                 "VARCHAR[]": "array<string>"}


def sql_rows(folder: str, name: str):
    rel = duck(folder).sql(reference_sql(name))
    types = [SPARK_TYPE_OF.get(str(t), str(t).lower()) for t in rel.types]
    return rel.columns, types, rel.fetchall()


def assert_same(spark_df, folder: str, name: str, ordered: bool = False):
    cols, types, expected = sql_rows(folder, name)
    got = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert [f.dataType.simpleString() for f in spark_df.schema.fields] == types, name
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    a, b = normalized(got), normalized(expected)
    if a != b:
        extra = [r for r in a if r not in b][:5]
        missing = [r for r in b if r not in a][:5]
        raise AssertionError(f"{name}: {len(a)} rows vs {len(b)}; spark-only {extra}; sql-only {missing}")
