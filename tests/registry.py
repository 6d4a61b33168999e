"""Finds the job function of a query: ``run_<query>`` in one of the plans modules."""

from __future__ import annotations

import importlib

PLAN_MODULES = ("activity", "capacity", "catalog", "curation", "directory",
                "drill_through", "feeds", "gateway", "landing", "monitoring", "oversight", "refresh", "settings", "stewardship", "usage")


def job(name: str):
    for mod in PLAN_MODULES:
        m = importlib.import_module(f"tenantlens.plans.{mod}")
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)
