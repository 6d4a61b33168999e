"""Access, ownership, lineage, settings, capacity and refresh reviews on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from tenantlens.plans.capacity import capacity_pressure, capacity_usage_windows
from tenantlens.plans.settings import tenant_setting_changes, tenant_settings
from tenantlens.plans.stewardship import downstream_impact, ownership_review, refresh_incidents

OLD, NEW = "feed/2025/11/01/a.json", "feed/2025/11/08/a.json"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_setting_changes_between_documents(spark):
    groups = "array<struct<graphId:string,name:string>>"
    setting = (f"settingName string, title string, enabled boolean, canSpecifySecurityGroups boolean, enabledSecurityGroups {groups}, "
               f"excludedSecurityGroups {groups}, tenantSettingGroup string, properties array<struct<name:string,value:string,type:string>>")

    def one(name, enabled, ids=None, title="t", properties=None):
        return (name, title, enabled, True, ids and [i and (i, i) for i in ids], None, "g", properties)

    documents = spark.createDataFrame(
        [("t/2025/01/01/s.json", [one("A", True, ["x", "y"]), one("B", True), one("C", False, []), one(None, True)]),
         ("t/2025/01/02/s.json", None),
         ("t/2025/01/04/r.json", []),
         ("t/2025/01/04/s.json", [one("C", False, None, "other title"), one("A", True, ["z", None, "y", "z"]), one("D", True), one("D", False, ["x"])]),
         ("t/2025/13/04/s.json", []),
         ("t/2025/01/05/s.json", [one("A", True, ["y", "z"]), one("C", False, properties=[("p", "1", "s")]), one("D", False, ["x"])])],
        f"source_file string, tenantSettings array<struct<{setting}>>")
    first, second, third = (dt.date(2025, 1, d) for d in (1, 4, 5))
    assert rows(tenant_setting_changes(documents)) == {
        ("A", second, first, "changed", True, True, 1, 1), ("B", second, first, "removed", True, None, 0, 0),
        ("D", second, first, "added", None, False, 1, 0), ("C", third, second, "changed", False, False, 0, 0)}
    assert tenant_settings(documents).count() == 11
    assert tenant_setting_changes(documents.limit(0)).count() == 0


def test_capacity_pressure_counts_each_window_once(spark):
    ddl = "capacityId string, WindowStartTime string, CUs double, CU_Limit double, Interactive_Delay_Pct double, Interactive_Rejection_Pct double, Background_Rejection_Pct double, Threshold double, source_file string"
    nan = float("nan")
    metrics = spark.createDataFrame(
        [("c", "2025-11-01T10:00:00", 5.0, 10.0, 101.0, 50.0, None, 100.0, OLD), ("c", "2025-11-01T10:00:00", 7.0, 10.0, 99.0, 50.0, None, 100.0, NEW),
         ("c", "2025-11-01T10:59:30", nan, 10.0, 120.0, 110.0, 100.0, 100.0, OLD), ("c", "junk", 9.0, 9.0, 9.0, 9.0, 9.0, 9.0, OLD),
         ("q", "2025-11-01T11:00:00", None, 0.0, nan, None, None, 100.0, OLD)], ddl)
    capacities = spark.createDataFrame([("c", "Main", NEW)], "id string, displayName string, source_file string").selectExpr(
        "*", "'F2' sku", "'Active' state", "'r' region", "'Admin' capacityUserAccessRight", "array('a') admins", "array('a') users")
    assert rows(capacity_pressure(metrics, capacities)) == {
        ("c", at("2025-11-01 10:00"), "Main", 2, 7.0, 20.0, 0.35, 1, 1, 0), ("q", at("2025-11-01 11:00"), None, 1, None, 0.0, None, 0, 0, 0)}
    assert capacity_usage_windows(metrics.unionByName(metrics)).count() == 5


def test_impact_follows_links_and_ends_in_cycles(spark):
    use = "datasourceUsages array<struct<datasourceInstanceId:string>>"
    ws = (f"datasets array<struct<id:string,{use.replace(' ', ':', 1)},upstreamDatasets:array<struct<targetDatasetId:string>>>>, "
          f"dataflows array<struct<objectId:string,id:string,{use.replace(' ', ':', 1)}>>, reports array<struct<id:string,datasetId:string>>, "
          "dashboards array<struct<id:string,tiles:array<struct<reportId:string,datasetId:string>>>>, "
          "Notebook array<struct<id:string,relations:array<struct<dependentOnArtifactId:string>>>>")
    entry = ([("m1", [("src",), (None,)], [("m2",)]), ("m2", None, [("m1",)]), ("", [("src",)], None)], [(None, "f", [("src",)])],
             [("r", "m1"), ("s", None)], [("d", [("r", "m1"), ("", None)])], [("n", [("r",)]), None])
    current = spark.createDataFrame([(entry,), (entry,)], f"ws struct<{ws}>")
    assert rows(downstream_impact(current)) == {
        ("src", "m1", "dataset", 1), ("src", "f", "dataflow", 1), ("src", "m2", "dataset", 2), ("src", "r", "report", 2), ("src", "d", "dashboard", 2), ("src", "n", "notebook", 3),
        ("m1", "m2", "dataset", 1), ("m1", "r", "report", 1), ("m1", "d", "dashboard", 1), ("m1", "n", "notebook", 2),
        ("m2", "m1", "dataset", 1), ("m2", "r", "report", 2), ("m2", "d", "dashboard", 2), ("m2", "n", "notebook", 3),
        ("r", "d", "dashboard", 1), ("r", "n", "notebook", 1)}


def test_owners_missing_disabled_or_unknown(spark):
    def table(kind, *owners):
        return spark.createDataFrame([("w", f"{kind}{k}", None, owner) for k, owner in enumerate(owners)], f"WorkspaceId string, {kind}Id string, {kind}Name string, ConfiguredBy string")

    users = spark.createDataFrame([("1", "ann", True, NEW), ("2", "ann", False, NEW), ("3", "bob", None, NEW), ("4", "old", True, OLD)],
                                  "id string, userPrincipalName string, accountEnabled boolean, source_file string")
    found = ownership_review(table("Dataset", "ann", "bob", None), table("Dataflow", "", "ANN"), table("Datamart", "old"), users)
    assert {(r.ArtifactKind, r.ArtifactId, r.Owner, r.OwnerProblem) for r in found.collect()} == {
        ("dataset", "Dataset1", "bob", "Disabled"), ("dataset", "Dataset2", None, "No owner"), ("dataflow", "Dataflow0", "", "No owner"),
        ("dataflow", "Dataflow1", "ANN", "Not in directory"), ("datamart", "Datamart0", "old", "Not in directory")}


def test_refresh_incidents_run_from_failure_to_recovery(spark):
    def run(number, status, hour, error=None, file=NEW, end=True, dataset="m"):
        return (number, status, f"2025-11-01T{hour:02}:00:00.000Z", f"2025-11-01T{hour:02}:30:00.000Z" if end else None, error, dataset, file)

    runs = [run(1, "Completed", 1), run(2, "Failed", 2, '{"errorCode":"E1"}'), run(3, "Unknown", 3), run(4, "Failed", 4, '{"errorCode":"E2"}'), run(5, "Completed", 5, end=False),
            run(6, "Failed", 6, "{cut"), run(7, "Failed", 7, file=OLD), run(7, "Completed", 7), run(7, "Completed", 7), run(8, "Failed", 8), run(9, "Failed", 9, dataset="other")]
    refreshes = spark.createDataFrame(runs, "id long, status string, startTime string, endTime string, serviceExceptionJson string, dataset_id string, source_file string").selectExpr(
        "*", "'q' requestId", "'t' refreshType", "'w' workspace_id", "'w' workspace_name", "'n' dataset_name", "array('a') refreshAttempts")
    reports = spark.createDataFrame([("m", "r1"), ("m", "r1"), ("m", "r2"), ("m", None)], "DatasetId string, ReportId string")
    hour = lambda h, m=0: dt.datetime(2025, 11, 1, h, m)
    assert rows(refresh_incidents(refreshes, reports)) == {
        ("m", 2, hour(2), hour(4), 2, False, None, "E1", 2), ("m", 6, hour(6), hour(6), 1, False, hour(7, 30), None, 2),
        ("m", 8, hour(8), hour(8), 1, True, None, None, 2), ("other", 9, hour(9), hour(9), 1, True, None, None, 0)}
