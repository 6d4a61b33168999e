"""Gateway curation and impact on rows made up for the tests."""

from __future__ import annotations

import json

from tenantlens.plans.curation import curate_landed_gateways
from tenantlens.plans.feeds import app_snapshots, refresh_history
from tenantlens.plans.gateway import gateway_footprint, gateway_impact
from tenantlens.sources.tables import FEED_SCHEMAS

OLD, NEW = "gateways/2025/11/01/a.json", "gateways/2025/11/08/a.json"

DATASET = "id string, name string, isRefreshable boolean, datasourceUsages array<struct<datasourceInstanceId: string>>"
WORKSPACE = f"id string, name string, type string, reports array<struct<id: string, appId: string>>, datasets array<struct<{DATASET}>>"
INSTANCE = "datasourceId string, datasourceType string, gatewayId string, connectionDetails string"
SCANS = f"source_file string, workspaces array<struct<{WORKSPACE}>>, datasourceInstances array<struct<{INSTANCE}>>"


def test_one_date_replaces_itself_and_a_broken_file_is_reported(spark, scratch):
    def land(name: str, rows: list) -> None:
        spark.createDataFrame(rows, f"{FEED_SCHEMAS[name]}, source_file string").coalesce(1).write.mode("overwrite") \
            .parquet(f"{scratch}/landed/{name}.parquet")

    def curated() -> tuple[dict, list]:
        paths, rejects = curate_landed_gateways(spark, f"{scratch}/landed", f"{scratch}/curated")
        return ({r.GatewayId: r.GatewayName for r in spark.read.parquet(paths["gateway_list"]).collect()},
                [(r.feed, r.file.rsplit("/", 1)[-1]) for r in rejects.collect()])

    land("gateways", [("g1", "one", "t", "Live", OLD), ("g2", "two", "t", "Live", OLD), ("g2", "renamed", "t", "Live", NEW)])
    assert curated() == ({"g1": "one", "g2": "renamed"}, [])
    land("gateways", [("g3", "three", "t", "Live", NEW)])
    with open(f"{scratch}/landed/gateways.parquet/part-broken.parquet", "w", encoding="utf-8") as broken:
        broken.write("not a Parquet file")
    assert curated() == ({"g1": "one", "g2": "two", "g3": "three"}, [("gateways", "part-broken.parquet")])


def test_usages_without_an_instance_stay_in_the_impact(spark):
    details = json.dumps({"server": "s", "port": 5})
    scans = spark.createDataFrame([(OLD, [("w", "W", "Workspace", None, [("d", "D", True, [("i",), (None,), ("gone",)])])],
                                    [("i", "Sql", "g", details), (None, "Sql", "g", details)])], SCANS)
    sources = spark.createDataFrame([("i", "g", None, "first", "Sql", "Key", "{}", OLD)],
                                    f"{FEED_SCHEMAS['gateway_datasources']}, source_file string")
    found = {(r.DatasourceInstanceId, r.DatasourceType, r.Server, r.GatewayDatasourceName)
             for r in gateway_impact(scans, sources).collect()}
    assert found == {("i", "Sql", "s", "first"), (None, None, None, None), ("gone", None, None, None)}


def test_a_run_of_a_model_listed_twice_counts_once(spark, data_root):
    refreshes = spark.read.parquet(f"{data_root}/sf0.001/dataset_refreshes.parquet")
    model = refreshes.where("dataset_id <> ''").first().dataset_id
    scans = spark.createDataFrame([(OLD, [(w, w, "Workspace", None, [(model, "D", True, None)]) for w in ("v", "w")], None)], SCANS)
    ids = [r.id for r in refresh_history(refreshes, scans).collect()]
    assert ids and len(ids) == len(set(ids))


def test_an_app_is_named_by_one_workspace(spark):
    app = [("r1", "app"), ("r2", None)]
    scans = spark.createDataFrame([(OLD, [("a", "Zoo", "Workspace", app, None), ("b", "Ark", "Workspace", [("r3", "app")], None)], None)], SCANS)
    assert [tuple(r)[1:] for r in app_snapshots(scans).collect()] == [("app", "a", "Zoo", 2)]


def test_footprint_counts_children_without_multiplying_them(spark):
    made = {"gateway_list": ("GatewayName string", [("g", "G"), ("h", "H")]), "datasource_access": ("UserId string", [("g", "u"), ("g", "u"), ("g", "v"), (None, "w")]),
            "datasource_connectivity": ("Status string", [("g", "success"), ("g", "failed"), ("g", "failed")]), "datasource_instances": ("i string", [("g", "1"), ("g", "2")]),
            "gateway_datasource_list": ("i string", [("g", "1")]), "datasource_details": ("i string", [("g", "1")]),
            "gateway_impact": ("DatasetId string", [("g", "d"), ("g", "d"), ("gone", "e")])}
    tables = {name: spark.createDataFrame(rows, f"GatewayId string, {column}") for name, (column, rows) in made.items()}
    assert {tuple(r) for r in gateway_footprint(tables).collect()} == {("g", "G", 2, 3, 2, 2, 1, 1, 1), ("h", "H", 0, 0, 0, 0, 0, 0, 0)}
