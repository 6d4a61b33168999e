"""Daily inventories out of two scans made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tenantlens.plans.feeds import app_snapshots, domain_workspaces, item_inventory, modified_workspaces, refresh_history, refreshables, workspace_snapshots
from tenantlens.sources.tables import FEED_SCHEMAS

OLD, NEW = dt.date(2025, 9, 1), dt.date(2025, 9, 8)


def scans(spark):
    first = [("w", "W", "sales", [("r1", "R1", "app"), ("r2", "R2", "app"), None], [("f", "F")]), ("a", "Z", None, [("r3", "R3", "app")], None)]
    second = [("w", "W2", "sales", [("r1", "R1", None)], []), None]
    return spark.createDataFrame(
        [("scan/2025/09/01/x.scanResults.json", first), ("scan/2025/09/08/x.scanResults.json", second)],
        "source_file string, workspaces array<struct<id:string,name:string,domainId:string,"
        "reports:array<struct<id:string,name:string,appId:string>>,dataflows:array<struct<objectId:string,name:string>>>>")


def test_inventories_of_two_scans(spark):
    made = scans(spark)
    assert {tuple(r) for r in item_inventory(made).collect()} == {
        (OLD, "w", "reports", "r1", "R1"), (OLD, "w", "reports", "r2", "R2"), (OLD, "w", "dataflows", "f", "F"),
        (OLD, "a", "reports", "r3", "R3"), (NEW, "w", "reports", "r1", "R1")}
    assert [tuple(r) for r in app_snapshots(made).collect()] == [(OLD, "app", "a", "Z", 3)]
    assert [tuple(r) for r in domain_workspaces(made).collect()] == [("sales", "w", "W2", NEW)]


MODEL = "id:string,name:string,configuredBy:string,targetStorageMode:string,isRefreshable:boolean,modifiedDateTime:string"
MODEL_SCANS = ("source_file string, workspaces array<struct<id:string,name:string,type:string,state:string,capacityId:string,"
               f"reports:array<struct<id:string,modifiedDateTime:string>>,datasets:array<struct<{MODEL}>>>>")


def model(name: str, refreshable: bool | None, modified: str | None = None) -> tuple:
    return (name, name.upper(), "ann", "Import", refreshable, modified)


def model_scans(spark):
    """A full scan, then a partial one that lists two of its workspaces again."""
    first = [("a", "A", "Workspace", "Active", "c", None, [model("m1", True), model("m2", False), model("", True)]),
             ("b", "B", "Workspace", "Active", "gone", [("r", "2025-09-07T12:00:00Z")], [model("m3", True), model("m4", None)]),
             ("p", "P", "PersonalGroup", "Active", None, None, [model("m5", True, "2025-09-08T01:00:00Z")]),
             ("x", "X", "Workspace", "Deleted", None, [("s", "2025-09-08T01:00:00Z")], None)]
    second = [("a", "A1", "Workspace", "Active", "c", None, []), ("a", "A2", "Workspace", "Active", "c", None, [model("m1", True)])]
    return spark.createDataFrame([("scan/2025/09/01/x.fullscan.json", first), ("scan/2025/09/08/y.json", second)], MODEL_SCANS)


def test_the_last_entry_of_a_day_is_its_workspace(spark):
    found = workspace_snapshots(model_scans(spark))
    assert {"reports", "datasets"}.isdisjoint(found.columns)
    assert {(r.SnapshotDate, r.id, r.name) for r in found.collect()} == {(OLD, "a", "A"), (OLD, "b", "B"), (OLD, "p", "P"), (OLD, "x", "X"), (NEW, "a", "A2")}


def test_refreshable_models_with_their_capacity(spark):
    capacities = spark.createDataFrame([("c", "Cap", "F2", "Active", "West", None, [], [], "capacities/2025/09/01/c.json")],
                                       f"{FEED_SCHEMAS['capacities']}, source_file string")
    found = refreshables(model_scans(spark), capacities).select("id", "group_name", "capacity_id", "capacity_displayName", "capacity_sku")
    assert {tuple(r) for r in found.collect()} == {("m1", "A2", "c", "Cap", "F2"), ("m3", "B", "gone", None, None), ("m5", "P", None, None, None)}


def test_runs_of_refreshable_models(spark):
    attempt = "array<struct<attemptId:int,type:string,startTime:string,endTime:string,serviceExceptionJson:string>>"
    day, next_day = "refreshes/2025/09/01/r.json", "refreshes/2025/09/02/r.json"
    runs = spark.createDataFrame(
        [(1, "q1", "Unknown", day, "m1"), (1, "q1", "Completed", next_day, "m1"), (2, "q2", "Completed", day, "m2"), (3, "q3", "Failed", day, "m4"), (4, "q4", "Failed", day, None)],
        "id long, requestId string, status string, source_file string, dataset_id string").selectExpr(
        "*", "'Scheduled' refreshType", "'2025-09-01T01:00:00Z' startTime", "null endTime", "null serviceExceptionJson", "'w' workspace_id", "'W' workspace_name",
        "'M' dataset_name", f"cast(null as {attempt}) refreshAttempts")
    assert [(r.id, r.status, r.startTime) for r in refresh_history(runs, model_scans(spark)).collect()] == [(1, "Completed", dt.datetime(2025, 9, 1, 1))]


@pytest.mark.parametrize("last_full, options, expected", [
    ("2025-09-01", {}, {"a"}),
    ("2025-07-01", {}, {"a", "b"}),
    ("2025-09-01", {"include_personal": True, "include_inactive": True}, {"a", "p", "x"}),
    ("2025-09-01", {"all_workspaces": True}, {"a", "b"})])
def test_workspaces_changed_since_the_last_run(spark, last_full, options, expected):
    """The last run was on 8 September; after a gap of 30 days or more to the last full scan, the last 30 days count."""
    found = modified_workspaces(model_scans(spark), "2025-09-08 06:00:00", f"{last_full} 00:00:00", "2025-09-09 00:00:00", **options)
    assert {r.WorkspaceId for r in found.collect()} == expected
