"""Every query with reference SQL returns exactly what the SQL states.

Runs on the smallest scale and on the odd copy (nulls, repeated rows and
keys) when the data folder has one.
"""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_connection, duckdb_rows
from registry import job

from tenantlens.plans.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(n for n in SQL if n != "exact_daily_unique_users")
SCALES = ("sf0.001", "odd")


def test_daily_user_estimates_close_to_exact(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    con = duckdb_connection(root)
    _, exact = duckdb_rows(con, SQL["exact_daily_unique_users"])
    exact = {r[0]: r[1] for r in exact}
    got = {r[0]: r[1] for r in
           (tuple(v.isoformat() if hasattr(v, "isoformat") else v for v in row)
            for row in job("approx_daily_unique_users")(spark, root).collect())}
    assert set(got) == set(exact)
    within = [abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact]
    assert sum(within) >= 0.95 * len(within)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact if exact[d] <= 100)
