"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["membership", "user_profile", "staff", "staff_daily", "department", "job_title", "staff_role",
          "group_log", "campaign_log", "phone_log", "people_raw", "text_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql):
    rel = con.sql(sql)
    rows = rel.fetchall()
    cols = [c for c in rel.columns]
    return cols, sorted((tuple(norm(x) for x in r) for r in rows), key=sort_key)


def assert_same(df, con, sql):
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = spark_rows(df)
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    for g, e in zip(got, expected):
        assert g == e, f"row {g} != {e}"


def most_rows(df):
    """Rows that the busiest step of a collected query made."""
    def steps(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            inner = [plan.executedPlan()]
        elif kind.endswith("QueryStageExec"):
            inner = [plan.plan()]
        else:
            inner = [plan.children().apply(i) for i in range(plan.children().size())]
        rows = plan.metrics().get("numOutputRows")
        return [rows.get().value() if rows.isDefined() else 0] + [n for step in inner for n in steps(step)]

    return max(steps(df._jdf.queryExecution().executedPlan()))
