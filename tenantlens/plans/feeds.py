"""Feed jobs: daily inventories and selections derived from the landed feeds.

The service's list endpoints (workspaces, items, apps, domains, refreshables)
return the same entities the catalog scan describes, so these jobs build the
daily inventories from the scan entries: one snapshot per scan day, each row
carrying its snapshot date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import utc_timestamp
from tenantlens.operators.reshape import array_fields, project_scalars
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.plans import catalog
from tenantlens.plans.gateway import capacity_list
from tenantlens.plans.refresh import current_runs
from tenantlens.sources.tables import read_table

# Days after which the gap between the last run and the last full scan forces a 30-day window.
FULL_SCAN_GAP_DAYS = 30
PERSONAL_WORKSPACE_TYPES = ("PersonalGroup", "Personal")
ACTIVE_STATE = "Active"


def workspace_snapshots(scans: DataFrame) -> DataFrame:
    """The workspace list per scan day: scalar fields of each workspace entry,
    one row per (snapshot date, workspace id), the day's newest entry winning."""
    entries = catalog.scan_entries(scans).withColumn("WorkspaceId", F.col("ws.id"))
    daily = latest_per_key(entries, ["SnapshotDate", "WorkspaceId"], ["source_file", "ws_pos"])
    return project_scalars(daily, "ws", keep=["SnapshotDate", "source_file"])


def item_inventory(scans: DataFrame) -> DataFrame:
    """Every artifact of every kind listed on each scan day, with its workspace."""
    entries = catalog.scan_entries(scans)
    ws_type = entries.schema["ws"].dataType
    parts = []
    for kind in array_fields(ws_type):
        el = ws_type[kind].dataType.elementType
        fields = el.fieldNames() if hasattr(el, "fieldNames") else []
        item_id = F.col("a.id") if "id" in fields else F.lit(None).cast("string")
        if "objectId" in fields:
            item_id = F.coalesce(item_id, F.col("a.objectId"))
        name = F.col("a.name") if "name" in fields else F.lit(None).cast("string")
        if "displayName" in fields:
            name = F.coalesce(name, F.col("a.displayName"))
        parts.append(entries.select("SnapshotDate", "source_file", F.col("ws.id").alias("WorkspaceId"),
                                    F.explode(F.col("ws").getField(kind)).alias("a"))
                     .where(F.col("a").isNotNull())
                     .select("SnapshotDate", "WorkspaceId", F.lit(kind).alias("ItemType"),
                             item_id.cast("string").alias("ItemId"), name.cast("string").alias("ItemName")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def app_snapshots(scans: DataFrame) -> DataFrame:
    """Published apps per scan day: each app id with its workspace and the reports it carries.

    Of several workspaces, the one with the smallest id is named."""
    reports = catalog.scan_entries(scans).select(
        "SnapshotDate", F.col("ws.id").alias("WorkspaceId"), F.col("ws.name").alias("WorkspaceName"),
        F.explode("ws.reports").alias("r")).where(F.col("r.appId").isNotNull())
    return reports.groupBy("SnapshotDate", F.col("r.appId").alias("AppId")).agg(
        F.min(F.struct(F.col("WorkspaceId").isNull(), "WorkspaceId", "WorkspaceName")).alias("w"),
        F.count_distinct("r.id").cast("bigint").alias("ReportCount")) \
        .select("SnapshotDate", "AppId", "w.WorkspaceId", "w.WorkspaceName", "ReportCount")


def domain_workspaces(scans: DataFrame) -> DataFrame:
    """One row per domain and assigned current workspace; workspaces without a
    domain are left out, so domains without workspaces never appear."""
    current = catalog.current_entries(scans, ["domainId", "name"])
    return current.where(F.col("ws.domainId").isNotNull()).select(
        F.col("ws.domainId").alias("DomainId"), F.col("WorkspaceId").alias("workspaceId"),
        F.col("ws.name").alias("workspace"), "SnapshotDate")


def refreshables(scans: DataFrame, capacities: DataFrame) -> DataFrame:
    """Refreshable current datasets with workspace (group) and capacity fields as columns."""
    current = catalog.current_entries(scans, ["name", "type", "datasets", "capacityId"])
    ds = catalog.current_datasets(current).where(F.coalesce(F.col("d.isRefreshable"), F.lit(False)))
    caps = capacity_list(capacities).select(
        F.col("CapacityId").alias("capacity_id"), F.col("CapacityName").alias("capacity_displayName"),
        F.col("Sku").alias("capacity_sku"), F.col("State").alias("capacity_state"),
        F.col("Region").alias("capacity_region"))
    ws_cap = current.select("WorkspaceId", F.col("ws.capacityId").alias("capacity_id"))
    rows = ds.join(ws_cap, "WorkspaceId", "left").join(caps, "capacity_id", "left")
    return rows.select(
        F.col("DatasetId").alias("id"), F.col("DatasetName").alias("name"),
        F.col("d.configuredBy").alias("configuredBy"), F.col("d.targetStorageMode").alias("storageMode"),
        F.col("WorkspaceId").alias("group_id"), F.col("WorkspaceName").alias("group_name"),
        "capacity_id", "capacity_displayName", "capacity_sku", "capacity_state", "capacity_region",
        F.col("SnapshotDate"))


def refresh_history(refreshes: DataFrame, scans: DataFrame) -> DataFrame:
    """Current refresh runs of refreshable datasets (add-rows datasets excluded when
    the scan says so), with workspace and dataset id and name."""
    datasets = catalog.current_datasets(catalog.current_entries(scans, ["name", "type", "datasets"]))
    d = F.col("d")
    add_rows = (d.getField("addRowsAPIEnabled") if "addRowsAPIEnabled" in
                datasets.schema["d"].dataType.fieldNames() else F.lit(False))
    eligible = datasets.where(F.coalesce(d.getField("isRefreshable"), F.lit(False))
                              & ~F.coalesce(add_rows, F.lit(False))) \
        .select(F.col("DatasetId").alias("dataset_id"))
    runs = current_runs(refreshes)
    return runs.join(eligible, "dataset_id", "left_semi").select(
        F.col("workspace_id"), F.col("workspace_name"), "dataset_id", "dataset_name", "id", "requestId",
        "refreshType", "status", utc_timestamp("startTime").alias("startTime"),
        utc_timestamp("endTime").alias("endTime"))


def _as_ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))


def modified_workspaces(scans: DataFrame, last_run, last_full_scan, as_of,
                        all_workspaces: bool = False, include_personal: bool = False,
                        include_inactive: bool = False) -> DataFrame:
    """Current workspaces changed since the last run's midnight.

    A workspace's change time is the newest of its artifacts' modification
    times and, when it was listed by a partial (change-driven) scan, that
    scan's day. When the last run and the last full scan are 30 or more days
    apart, the window is the 30 days before ``as_of`` instead;
    ``all_workspaces`` drops the window. Personal and inactive workspaces are
    left out unless asked for.
    """
    entries = catalog.scan_entries(scans)
    seen = entries.where(~F.col("IsFullScan")).groupBy(F.col("ws.id").alias("WorkspaceId")) \
        .agg(F.max(F.col("SnapshotDate").cast("timestamp")).alias("listed"))
    current = catalog.current_entries(scans, ["name", "type", "state", "reports", "datasets"])
    modified = F.greatest(
        F.array_max(F.transform("ws.reports", lambda r: utc_timestamp(r.getField("modifiedDateTime")))),
        F.array_max(F.transform("ws.datasets", lambda x: utc_timestamp(x.getField("modifiedDateTime")))))
    ws = current.select("WorkspaceId", F.col("ws.name").alias("WorkspaceName"), F.col("ws.type").alias("Type"),
                        F.col("ws.state").alias("State"), modified.alias("artifacts_modified")) \
        .join(seen, "WorkspaceId", "left") \
        .withColumn("LastModified", F.greatest("artifacts_modified", "listed"))
    last_run_ts, full_ts, at = _as_ts(last_run), _as_ts(last_full_scan), _as_ts(as_of)
    long_gap = F.abs(F.timestamp_diff("DAY", full_ts, last_run_ts)) >= FULL_SCAN_GAP_DAYS
    cutoff = F.when(long_gap, at - F.expr(f"INTERVAL {FULL_SCAN_GAP_DAYS} DAYS")) \
        .otherwise(F.date_trunc("DAY", last_run_ts))
    cond = F.lit(True) if all_workspaces else (F.col("LastModified") >= cutoff)
    if not include_personal:
        cond = cond & ~F.coalesce(F.col("Type").isin(list(PERSONAL_WORKSPACE_TYPES)), F.lit(False))
    if not include_inactive:
        cond = cond & F.coalesce(F.col("State") == ACTIVE_STATE, F.lit(False))
    return ws.where(cond).select("WorkspaceId", "WorkspaceName", "Type", "State", "LastModified",
                                cutoff.alias("ModifiedSince"))


# ---------------------------------------------------------------- jobs over a feed root

def _scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_scans")


def run_workspace_snapshots(spark, root):
    return workspace_snapshots(_scans(spark, root))


def run_item_inventory(spark, root):
    return item_inventory(_scans(spark, root))


def run_app_snapshots(spark, root):
    return app_snapshots(_scans(spark, root))


def run_domain_workspaces(spark, root):
    return domain_workspaces(_scans(spark, root))


def run_refreshables(spark, root):
    return refreshables(_scans(spark, root), read_table(spark, root, "capacities"))


def run_refresh_history(spark, root):
    return refresh_history(read_table(spark, root, "dataset_refreshes"), _scans(spark, root))


def run_modified_workspaces(spark, root):
    """Changes over the week before the end of the newest scan day; the last
    full scan is the newest baseline file's day."""
    scans = _scans(spark, root)
    entries = catalog.scan_entries(scans)
    as_of = entries.select(F.date_add(F.max("SnapshotDate"), 1).cast("timestamp")).scalar()
    last_full = entries.where("IsFullScan").select(F.max("SnapshotDate").cast("timestamp")).scalar()
    return modified_workspaces(scans, as_of - F.expr("INTERVAL 7 DAYS"), last_full, as_of)

