"""Streams over files made up for the tests, stopped and started again between files."""

from __future__ import annotations

import datetime as dt
import json
import os
from tenantlens.streaming.catalog import current_catalog_stream, latest_state

EVENTS = "Id string, UserId string, IsSuccess boolean, CreationTime string"
SCANS = "source_file string, workspaces array<struct<id:string,name:string>>"


def _land(folder: str, name: str, rows: list) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.writelines(json.dumps(row) + "\n" for row in rows)


def _scan(day: int, *workspaces: tuple) -> dict:
    return {"source_file": f"scans/2025/09/{day:02d}/a.scanResults.json", "workspaces": [dict(zip(("id", "name"), w)) for w in workspaces]}


def test_small_scan_changes_only_its_own_workspaces(spark, scratch):
    def run(name: str, scan: dict) -> dict:
        _land(f"{scratch}/in", name, [scan])
        current_catalog_stream(spark, f"{scratch}/in", SCANS, f"{scratch}/state", f"{scratch}/checkpoint").awaitTermination()
        return {r.WorkspaceId: r.ws.name for r in latest_state(spark, f"{scratch}/state").collect()}

    assert run("1.json", _scan(5, ("a", "A"), ("b", "B"), ("c", "C"), (None, "nobody"))) == {"a": "A", "b": "B", "c": "C"}
    assert run("2.json", _scan(9, ("b", "older in the list"), ("b", "B2"))) == {"a": "A", "b": "B2", "c": "C"}
    assert run("3.json", _scan(1, ("b", "late"), ("d", "D"))) == {"a": "A", "b": "B2", "c": "C", "d": "D"}
    written = spark.read.parquet(f"{scratch}/state").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in written) == [1, 2, 3]
