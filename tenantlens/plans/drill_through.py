"""Drill-through: narrow the whole catalog to what belongs to some chosen rows.

The catalog's tables are related by keys. Rows chosen in any one of them, be it a
workspace, a model's column, a security role or a data source, narrow every other table:
the selection spreads from table to table along the relationships, in both directions,
as semi-joins on distinct keys. Spark broadcasts these keys while they are few.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans import catalog

#: Pairs of related tables and the key they share. Where two ways to a table are equally short, the earlier pair counts.
RELATIONSHIPS = (
    ("catalog_datasets", "catalog_reports", "DatasetId"),
    ("catalog_datasets", "dataset_tables", "DatasetId"),
    ("catalog_datasets", "dataset_expressions", "DatasetId"),
    ("catalog_datasets", "dataset_roles", "DatasetId"),
    ("catalog_datasets", "refresh_schedules", "DatasetId"),
    ("catalog_datasets", "refresh_schedule_days", "DatasetId"),
    ("catalog_datasets", "refresh_schedule_times", "DatasetId"),
    ("catalog_datasets", "datasource_usages", "DatasetId"),
    ("datasource_usages", "datasource_instances", "DatasourceInstanceId"),
    ("dataset_tables", "dataset_columns", "DatasetTableKey"),
    ("dataset_tables", "dataset_measures", "DatasetTableKey"),
    ("dataset_roles", "dataset_role_members", ("DatasetId", "RoleName")),
    ("catalog_workspaces", "catalog_datasets", "WorkspaceId"),
    ("catalog_workspaces", "catalog_reports", "WorkspaceId"),
    ("catalog_workspaces", "catalog_dashboards", "WorkspaceId"),
    ("catalog_workspaces", "catalog_dataflows", "WorkspaceId"),
    ("catalog_workspaces", "catalog_datamarts", "WorkspaceId"),
)

#: The columns that identify and name a row of each table in a listing.
LISTED_COLUMNS = {
    "catalog_workspaces": ("WorkspaceId", "WorkspaceName"), "catalog_datasets": ("DatasetId", "DatasetName"),
    "catalog_reports": ("ReportId", "ReportName"), "catalog_dashboards": ("DashboardId", "DashboardName"),
    "catalog_dataflows": ("DataflowId", "DataflowName"), "catalog_datamarts": ("DatamartId", "DatamartName"),
    "dataset_tables": ("DatasetTableKey", "TableName"), "dataset_columns": ("ColumnKey", "ColumnName"),
    "dataset_measures": ("MeasureKey", "MeasureName"), "dataset_expressions": ("DatasetExpressionKey", "ExpressionName"),
    "dataset_roles": ("DatasetId", "RoleName"), "dataset_role_members": ("MemberId", "MemberName"),
    "refresh_schedules": ("DatasetId", "LocalTimeZoneId"),
    "refresh_schedule_days": ("DatasetRefreshScheduleDayKey", "RefreshScheduleDay"),
    "refresh_schedule_times": ("DatasetRefreshScheduleTimeKey", "RefreshScheduleTime"),
    "datasource_usages": ("DatasetDatasourceUsageKey", "DatasetName"),
    "datasource_instances": ("DatasourceInstanceId", "DatasourceType"),
}


def filter_catalog(tables: Mapping[str, DataFrame], start: str, chosen: DataFrame) -> dict[str, DataFrame]:
    """The curated catalog tables, narrowed to what is related to ``chosen`` rows of the table ``start``.

    Each table is reached once, by the shortest chain of relationships: a chosen workspace
    keeps the reports in it, a chosen model the reports built on it, wherever they are. Rows
    with a null key belong to nothing. Tables missing from ``tables`` are passed over, along
    with those that only they lead to.
    """
    narrowed = {start: chosen}
    reached = [start]
    for here in reached:
        for left, right, key in RELATIONSHIPS:
            if here not in (left, right):
                continue
            there = right if here == left else left
            if there in narrowed or there not in tables:
                continue
            keys = [key] if isinstance(key, str) else list(key)
            narrowed[there] = tables[there].join(narrowed[here].select(*keys).distinct(), keys, "left_semi")
            reached.append(there)
    return narrowed


def related_items(narrowed: Mapping[str, DataFrame]) -> DataFrame:
    """One row per row of the narrowed tables: table_name, item_id and item_name."""
    parts = [df.select(F.lit(name).alias("table_name"), *(F.col(column).alias(alias) for column, alias in
                                                         zip(LISTED_COLUMNS[name], ("item_id", "item_name"), strict=True)))
             for name, df in narrowed.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def most_used_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The data source instance that most models use; of equals, the one with the smallest id."""
    top = tables["datasource_usages"].groupBy("DatasourceInstanceId").agg(F.count_distinct("DatasetId").alias("models")) \
        .orderBy(F.desc("models"), "DatasourceInstanceId").limit(1)
    return tables["datasource_instances"].join(top, "DatasourceInstanceId", "left_semi")


def run_filter_catalog(spark: SparkSession, root: str, start: str | None = None, condition: str | None = None) -> DataFrame:
    """Everything in the catalog that is related to the rows of ``start`` that meet a SQL ``condition``.

    Without them, all that hangs on the data source most models use.
    """
    names = dict.fromkeys(chain.from_iterable((left, right) for left, right, _ in RELATIONSHIPS))
    tables = {name: catalog.TABLE_JOBS[name](spark, root) for name in names}
    if start is None:
        return related_items(filter_catalog(tables, "datasource_instances", most_used_source(tables)))
    return related_items(filter_catalog(tables, start, tables[start].where(condition or "true")))
