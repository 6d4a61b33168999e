"""The dated archive, and the reshaping it rests on, by hand-worked rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from tenantlens.operators.reshape import explode_child, project_leaves
from tenantlens.plans.archive import archive_catalog

OLD, NEW = dt.date(2025, 9, 1), dt.date(2025, 9, 8)
SCANS = ("source_file string, workspaces array<struct<id:string,name:string,flows:array<struct<objectId:string,name:string>>,"
         "models:array<struct<id:string,name:string,label:struct<id:string,level:int>,tags:array<string>,"
         "tables:array<struct<name:string,columns:array<struct<name:string,parentKey:string>>>>>>>>")


def rows(df) -> set:
    return {tuple(r) for r in df.collect()}


def land(spark, root: str, scans: list) -> None:
    spark.createDataFrame(scans, SCANS).write.mode("overwrite").parquet(f"{root}/catalog_scans.parquet")


def test_repeated_leaf_names_keep_all_values(spark):
    df = spark.createDataFrame([(7, (("deep",), "top", "mine", "long"))], "Key int, a struct<b:struct<name:string>,name:string,key:string,a_key:string>")
    out = project_leaves(df, "a", ["Key"])
    assert out.columns == ["Key", "a_b_name", "name", "a_key", "a_a_key"]
    assert tuple(out.first()) == (7, "deep", "top", "mine", "long")


def test_children_of_arrays(spark):
    df = spark.createDataFrame([(1, [("x",), None], ["p", None]), (2, [], None)], "k int, items array<struct<v:string>>, tags array<string>")
    assert rows(explode_child(df, "items", ["k"])) == {(1, "x")} and rows(explode_child(df, "tags", ["k"])) == {(1, "p")}
    missing = explode_child(df, "absent", ["k"])
    assert missing.columns == ["k"] and missing.count() == 0


def test_archive_keeps_each_day_and_replaces_a_day_that_comes_again(spark, scratch):
    model = ("m", "Sales", ("secret", 3), ["t"], [("Orders", [("id", "p"), (None, None)]), ("Empty", None)])
    early, late = ("w", "Early", None, []), ("w", "Late", [("f", "Flow"), None], [model])
    land(spark, scratch, [("scan/2025/09/01/a.json", [early, None, (None, "lost", None, [model])]), ("scan/2025/09/01/b.json", [late])])
    tables = archive_catalog(spark, scratch, f"{scratch}/archive")
    assert set(tables) == {"workspaces", "workspaces_flows", "workspaces_models", "workspaces_models_tables", "workspaces_models_tables_columns"}
    land(spark, scratch, [("scan/2025/09/08/c.json", [("w", "Later", None, None)])])
    tables = archive_catalog(spark, scratch, f"{scratch}/archive")

    def read(name: str, *columns: str) -> set:
        return rows(tables[name].select("SnapshotDate", "ParentKey", "ItemKey", *columns))

    assert read("workspaces", "id", "name") == {(OLD, None, "w-20250901", "w", "Late"), (NEW, None, "w-20250908", "w", "Later")}
    assert read("workspaces_flows", "name") == {(OLD, "w-20250901", "f-20250901", "Flow")}
    assert read("workspaces_models", "id", "models_label_id", "level") == {(OLD, "w-20250901", "m-20250901", "m", "secret", 3)}
    assert read("workspaces_models_tables", "name") == {
        (OLD, "m-20250901", "m-20250901-Orders", "Orders"), (OLD, "m-20250901", "m-20250901-Empty", "Empty")}
    assert read("workspaces_models_tables_columns", "name", "columns_parentKey") == {
        (OLD, "m-20250901-Orders", "m-20250901-Orders-id", "id", "p"), (OLD, "m-20250901-Orders", None, None, None)}
    land(spark, scratch, [("scan/2025/09/01/d.json", [("w", "Mended", None, None)])])
    tables = archive_catalog(spark, scratch, f"{scratch}/archive")
    assert read("workspaces", "name") == {(OLD, None, "w-20250901", "Mended"), (NEW, None, "w-20250908", "Later")}
