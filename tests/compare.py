"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

from pyspark.sql import DataFrame, Row

from vitrine.operators import reference_sql


def canon(value):
    if isinstance(value, Row):
        return {k: canon(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: canon(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [canon(v) for v in value]
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    return value


def _key(row: dict) -> str:
    return json.dumps(row, sort_keys=True, default=str)


def spark_rows(df: DataFrame) -> list[dict]:
    return [canon(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [canon(dict(zip(names, r))) for r in cur.fetchall()]


def render(name: str, package: str | None = None, **params) -> str:
    return reference_sql(name, package, **params)


def assert_same_rows(actual: list[dict], expected: list[dict]):
    a, e = Counter(map(_key, actual)), Counter(map(_key, expected))
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing)[:3]}; extra {list(extra)[:3]}")


def assert_matches_sql(df: DataFrame, con, name: str, package: str | None = None, **params):
    params.setdefault("as_of", "NULL")
    expected = duck_rows(con, render(name, package, **params))
    actual = spark_rows(df)
    if actual and expected:
        assert list(actual[0]) == list(expected[0]), (list(actual[0]), list(expected[0]))
    assert_same_rows(actual, expected)
