"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FEED_TABLES = (
    "activity_events", "catalog_scans", "directory_users", "subscribed_skus", "directory_groups",
    "group_members", "dataset_refreshes", "capacities", "gateways", "gateway_datasources",
    "gateway_checks", "gateway_users", "workspace_users", "setting_documents",
    "capacity_metrics", "documents",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(canonical(v, digits) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(canonical(v) for v in r) for r in rows)


def duckdb_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(canonical(v) for v in r) for r in cur.fetchall())


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {missing}\nextra {extra}"
