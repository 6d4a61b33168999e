"""Selections that spread over the related tables of a small catalog made up for the tests."""

from __future__ import annotations

from tenantlens.plans.drill_through import filter_catalog


def tables(spark) -> dict:
    made = {
        "catalog_workspaces": ("WorkspaceId string", [("w1",), ("w2",), (None,)]),
        "catalog_datasets": ("WorkspaceId string, DatasetId string", [("w1", "a"), ("w1", "b"), ("w2", "c")]),
        "catalog_reports": ("WorkspaceId string, DatasetId string, ReportId string",
                            [("w1", "a", "r1"), ("w2", "a", "r2"), ("w2", "c", "r3"), ("w1", None, "r4")]),
        "catalog_dashboards": ("WorkspaceId string, DashboardId string", [("w1", "d1"), ("w2", "d2")]),
        "dataset_tables": ("DatasetId string, DatasetTableKey string", [("a", "a-t"), ("a", "a-u"), ("b", "b-t"), ("c", None)]),
        "dataset_columns": ("DatasetTableKey string, ColumnKey string",
                            [("a-t", "a-t-x"), ("a-t", "a-t-y"), ("a-u", "a-u-x"), ("b-t", "b-t-x"), (None, None)]),
        "dataset_roles": ("DatasetId string, RoleName string", [("a", "all"), ("b", "all"), ("b", "few")]),
        "dataset_role_members": ("DatasetId string, RoleName string, MemberId string",
                                 [("a", "all", "m1"), ("b", "all", "m2"), ("b", "few", "m3")]),
        "datasource_usages": ("DatasetId string, DatasourceInstanceId string", [("a", "s1"), ("c", "s1"), ("b", "s2"), ("b", None)]),
        "datasource_instances": ("DatasourceInstanceId string", [("s1",), ("s2",), ("s3",)]),
    }
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in made.items()}


def narrowed(spark, start: str, condition: str) -> dict[str, set]:
    """The last column of every row that is left, by table."""
    t = tables(spark)
    return {name: {row[-1] for row in df.select(*t[name].columns).collect()}
            for name, df in filter_catalog(t, start, t[start].where(condition)).items()}


def test_a_workspace_keeps_its_own_reports(spark):
    got = narrowed(spark, "catalog_workspaces", "WorkspaceId = 'w1'")
    assert got["catalog_reports"] == {"r1", "r4"}
    assert got["catalog_datasets"] == {"a", "b"} and got["datasource_instances"] == {"s1", "s2"}
    assert got["catalog_dashboards"] == {"d1"} and got["dataset_columns"] == {"a-t-x", "a-t-y", "a-u-x", "b-t-x"}


def test_a_column_leads_up_to_its_model_and_down_to_the_rest(spark):
    assert narrowed(spark, "dataset_columns", "ColumnKey = 'a-t-y'") == {
        "dataset_columns": {"a-t-y"}, "dataset_tables": {"a-t"}, "catalog_datasets": {"a"}, "catalog_reports": {"r1", "r2"},
        "catalog_workspaces": {"w1"}, "catalog_dashboards": {"d1"}, "dataset_roles": {"all"}, "dataset_role_members": {"m1"},
        "datasource_usages": {"s1"}, "datasource_instances": {"s1"}}


def test_a_role_keeps_only_its_members(spark):
    got = narrowed(spark, "dataset_roles", "RoleName = 'few'")
    assert got["dataset_role_members"] == {"m3"} and got["catalog_datasets"] == {"b"} and got["dataset_tables"] == {"b-t"}
    assert got["catalog_reports"] == set()


def test_a_data_source_reaches_models_in_every_workspace(spark):
    got = narrowed(spark, "datasource_instances", "DatasourceInstanceId = 's1'")
    assert got["catalog_datasets"] == {"a", "c"} and got["catalog_workspaces"] == {"w1", "w2"}
    assert got["catalog_reports"] == {"r1", "r2", "r3"}


def test_an_unused_data_source_and_null_keys_belong_to_nothing(spark):
    got = narrowed(spark, "datasource_instances", "DatasourceInstanceId = 's3'")
    assert got.pop("datasource_instances") == {"s3"} and not any(got.values())
    got = narrowed(spark, "dataset_columns", "ColumnKey IS NULL")
    assert got.pop("dataset_columns") == {None} and not any(got.values())
