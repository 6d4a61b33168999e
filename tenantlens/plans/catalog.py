"""Catalog curation: scan results into keyed, current-state catalog tables.

A scan file lists up to 100 workspaces; one full baseline scan is followed by
partial scans of changed workspaces. A *scan entry* is one element of a
file's ``workspaces`` array. The *current* entry of a workspace is its newest
entry (snapshot date, then file, then position), chosen **before** exploding
artifacts, so artifacts dropped between scans disappear while workspaces
absent from a partial scan keep their older entry.

Current entries are found in two steps. The first reads only workspace ids and
places and finds the newest place of each id. The second joins these places, a
short list for each scan file, with the scans, so the nested workspaces are
neither shuffled nor sorted while the lists are small enough to broadcast.
Every catalog table below is then a chain of narrow ``explode`` projections
of the current entries: no further shuffle except where a table asks for
distinct rows or a per-key aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.functions.derive import (
    array_count,
    composite_key,
    connection_fields,
    distinct_with_null,
    distinct_with_null_if,
    snapshot_date,
    utc_timestamp,
)
from tenantlens.operators.reshape import array_fields, drop_blank_keys
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.session import checkpoint_root
from tenantlens.sources.tables import read_table

FULL_SCAN_SUFFIX = ".fullscan.json"
ENTRY_ORDER = ("SnapshotDate", "source_file", "ws_pos")


def _scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_scans")


# ---------------------------------------------------------------- entries

def scan_entries(scans: DataFrame, keep_null: bool = False) -> DataFrame:
    """One row per element of every file's ``workspaces`` array.

    Columns: ``source_file``, ``ws_pos`` (from 0), ``SnapshotDate``,
    ``IsFullScan`` and the entry struct ``ws``. Null elements give no row.
    """
    entries = scans.select("source_file", F.posexplode("workspaces").alias("ws_pos", "ws"))
    if not keep_null:
        entries = entries.where(F.col("ws").isNotNull())
    return entries.select(
        "source_file", F.col("ws_pos").cast("int").alias("ws_pos"),
        snapshot_date("source_file").alias("SnapshotDate"),
        F.col("source_file").endswith(FULL_SCAN_SUFFIX).alias("IsFullScan"),
        "ws",
    )


def _field_getter(name: str):
    """One-argument lambda for ``F.transform`` that keeps one field of each element."""
    return lambda element: element.getField(name)


def current_places(scans: DataFrame) -> DataFrame:
    """(source_file, places): where each file holds the newest entry of a workspace id."""
    ids = scans.select("source_file", F.posexplode("workspaces.id").alias("ws_pos", "WorkspaceId")) \
        .withColumn("SnapshotDate", snapshot_date("source_file"))
    newest = latest_per_key(ids, ["WorkspaceId"], list(ENTRY_ORDER))
    return newest.groupBy("source_file").agg(F.collect_set("ws_pos").alias("places"))


def current_entries(scans: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Each workspace id's newest scan entry; null ids are left out.

    A file may be given once only. ``fields`` names the entry fields a job reads.
    When given, each field is taken from the ``workspaces`` array before it is
    exploded (a per-field array the Parquet reader can prune to) and the fields are
    zipped back by position, so the reader skips every other nested array of the
    workspace tree. A dotted name such as ``reports.id`` keeps the array field
    ``reports`` as an array of that one sub-field: same length and enough to count
    elements.
    """
    element = scans.schema["workspaces"].dataType.elementType
    entries = F.col("workspaces")
    if fields is not None:
        columns, types = [], []
        for f in dict.fromkeys(["id", *fields]):
            name, _, sub = f.partition(".")
            if sub:
                inner = element[name].dataType.elementType[sub].dataType
                columns.append(F.transform(entries[name], _field_getter(sub)))
                types.append(T.StructField(name, T.ArrayType(inner)))
            else:
                columns.append(entries[name])
                types.append(element[name])
        entries = F.arrays_zip(*columns).cast(T.ArrayType(T.StructType(types)))
    files = scans.select("source_file", entries.alias("workspaces")).join(current_places(scans), "source_file")
    entries = files.select("source_file", "places", F.posexplode("workspaces").alias("ws_pos", "ws"))
    return entries.where(F.array_contains("places", F.col("ws_pos"))).select(
        "source_file", F.col("ws_pos").cast("int").alias("ws_pos"), snapshot_date("source_file").alias("SnapshotDate"),
        F.col("source_file").endswith(FULL_SCAN_SUFFIX).alias("IsFullScan"), "ws", F.col("ws.id").alias("WorkspaceId"))


def materialized_current(scans: DataFrame) -> DataFrame:
    """Current entries written once to the shared checkpoint folder.

    For jobs that derive many tables from the current entries: each table
    then reads the checkpointed entries instead of re-running the
    newest-entry aggregate over every scan, and the lineage is cut there.
    """
    checkpoint_root(scans.sparkSession)
    return current_entries(scans).checkpoint(eager=True)


def scan_workspaces(scans: DataFrame) -> DataFrame:
    """One row per workspace per scan file with snapshot date and full-scan flag."""
    return scan_entries(scans).select(
        "source_file", "ws_pos", "SnapshotDate", "IsFullScan",
        F.col("ws.id").alias("WorkspaceId"), F.col("ws.name").alias("WorkspaceName"),
        F.col("ws.type").alias("WorkspaceType"), F.col("ws.state").alias("State"),
        F.col("ws.capacityId").alias("CapacityId"))


def latest_workspace_scans(scans: DataFrame, mode: str = "workspace") -> DataFrame:
    """Newest entry per workspace (``workspace``), every entry of the newest file
    of the newest day (``file``), or every entry of the newest day (``day``).

    The newest file or day is a scalar subquery used as a filter.
    """
    entries = scan_entries(scans)
    if mode == "workspace":
        picked = current_entries(scans)
    elif mode == "file":
        newest = entries.select(F.max(F.struct("SnapshotDate", "source_file"))).scalar()
        picked = entries.where(F.struct("SnapshotDate", "source_file") == newest)
    elif mode == "day":
        picked = entries.where(F.col("SnapshotDate") == entries.select(F.max("SnapshotDate")).scalar())
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return picked.select(F.col("ws.id").alias("WorkspaceId"), "source_file", "ws_pos",
                         "SnapshotDate", F.col("ws.name").alias("WorkspaceName"))


# ---------------------------------------------------------------- workspace-level tables

# Entry fields ``catalog_workspaces`` reads; artifact arrays are only counted.
WORKSPACE_FIELDS = ("name", "description", "type", "state", "dataRetrievalState", "isOnDedicatedCapacity",
                    "capacityId", "defaultDatasetStorageFormat", "reports.id", "datasets.id",
                    "dashboards.id", "dataflows.id", "datamarts.id")


def catalog_workspaces(current: DataFrame) -> DataFrame:
    w = F.col("ws")
    return current.select(
        F.col("WorkspaceId"), w["name"].alias("WorkspaceName"), w["description"].alias("Description"),
        w["type"].alias("WorkspaceType"), w["state"].alias("State"),
        w["dataRetrievalState"].alias("DataRetrievalState"),
        w["isOnDedicatedCapacity"].alias("IsOnDedicatedCapacity"), w["capacityId"].alias("CapacityId"),
        w["defaultDatasetStorageFormat"].alias("DefaultDatasetStorageFormat"),
        array_count(w["reports"]).alias("ReportCount"), array_count(w["datasets"]).alias("DatasetCount"),
        array_count(w["dashboards"]).alias("DashboardCount"),
        array_count(w["dataflows"]).alias("DataflowCount"),
        array_count(w["datamarts"]).alias("DatamartCount"),
        "SnapshotDate")


def _artifacts(current: DataFrame, field: str, keep_null: bool = True) -> DataFrame:
    """Current entries exploded by one artifact array, as column ``a``."""
    out = current.select("WorkspaceId", F.col("ws.name").alias("WorkspaceName"),
                         F.col("ws.type").alias("WorkspaceType"), "SnapshotDate",
                         F.explode(F.col("ws").getField(field)).alias("a"))
    return out if keep_null else out.where(F.col("a").isNotNull())


def catalog_reports(current: DataFrame) -> DataFrame:
    a = F.col("a")
    return _artifacts(current, "reports", keep_null=False).select(
        "WorkspaceId", "WorkspaceName", a["id"].alias("ReportId"), a["name"].alias("ReportName"),
        a["datasetId"].alias("DatasetId"), a["reportType"].alias("ReportType"), a["format"].alias("Format"),
        a["appId"].alias("AppId"), utc_timestamp(a["createdDateTime"]).alias("CreatedDateTime"),
        utc_timestamp(a["modifiedDateTime"]).alias("ModifiedDateTime"), a["createdBy"].alias("CreatedBy"),
        a["createdById"].alias("CreatedById"), a["modifiedBy"].alias("ModifiedBy"),
        a["modifiedById"].alias("ModifiedById"), a["sensitivityLabel"]["labelId"].alias("SensitivityLabelId"),
        a["endorsementDetails"]["endorsement"].alias("Endorsement"))


def catalog_dashboards(current: DataFrame) -> DataFrame:
    a = F.col("a")
    return _artifacts(current, "dashboards").select(
        "WorkspaceId", "WorkspaceName", a["id"].alias("DashboardId"),
        F.coalesce(a["name"], a["displayName"]).alias("DashboardName"), a["isReadOnly"].alias("IsReadOnly"))


def catalog_dataflows(current: DataFrame) -> DataFrame:
    a = F.col("a")
    return _artifacts(current, "dataflows").select(
        "WorkspaceId", "WorkspaceName", F.coalesce(a["objectId"], a["id"]).alias("DataflowId"),
        F.coalesce(a["name"], a["displayName"]).alias("DataflowName"), a["description"].alias("Description"),
        a["configuredBy"].alias("ConfiguredBy"))


def catalog_datamarts(current: DataFrame) -> DataFrame:
    a = F.col("a")
    return _artifacts(current, "datamarts").select(
        "WorkspaceId", "WorkspaceName", F.coalesce(a["id"], a["objectId"]).alias("DatamartId"),
        F.coalesce(a["name"], a["displayName"]).alias("DatamartName"), a["description"].alias("Description"),
        a["type"].alias("DatamartType"), a["configuredBy"].alias("ConfiguredBy"))


# ---------------------------------------------------------------- dataset-level tables

def current_datasets(current: DataFrame) -> DataFrame:
    """Datasets of the current entries as struct ``d``; blank dataset ids dropped."""
    ds = _artifacts(current, "datasets").withColumn("DatasetId", F.col("a.id"))
    return drop_blank_keys(ds, "DatasetId").select(
        "WorkspaceId", "WorkspaceName", "WorkspaceType", "SnapshotDate", "DatasetId",
        F.col("a.name").alias("DatasetName"), F.col("a").alias("d"))


def catalog_datasets(datasets: DataFrame) -> DataFrame:
    d = F.col("d")
    return datasets.select(
        "WorkspaceId", "WorkspaceName", "WorkspaceType", "DatasetId", "DatasetName",
        d["configuredBy"].alias("ConfiguredBy"), d["configuredById"].alias("ConfiguredById"),
        d["modifiedBy"].alias("ModifiedBy"), utc_timestamp(d["createdDate"]).alias("CreatedDate"),
        utc_timestamp(d["modifiedDateTime"]).alias("ModifiedDateTime"),
        d["targetStorageMode"].alias("TargetStorageMode"),
        d["contentProviderType"].alias("ContentProviderType"), d["isRefreshable"].alias("IsRefreshable"),
        d["isEffectiveIdentityRequired"].alias("IsEffectiveIdentityRequired"),
        d["isEffectiveIdentityRolesRequired"].alias("IsEffectiveIdentityRolesRequired"),
        d["sensitivityLabel"]["labelId"].alias("SensitivityLabelId"),
        d["endorsementDetails"]["endorsement"].alias("Endorsement"),
        array_count(d["tables"]).alias("TableCount"), array_count(d["roles"]).alias("RoleCount"),
        array_count(d["datasourceUsages"]).alias("DatasourceUsageCount"))


def _tables(datasets: DataFrame) -> DataFrame:
    return datasets.select("WorkspaceId", "DatasetId", "DatasetName", "SnapshotDate",
                           F.explode("d.tables").alias("t")) \
        .withColumn("TableName", F.col("t.name"))


def dataset_tables(datasets: DataFrame) -> DataFrame:
    t = F.col("t")
    return _tables(datasets).select(
        "WorkspaceId", "DatasetId", "DatasetName", "TableName",
        composite_key("DatasetId", "TableName").alias("DatasetTableKey"),
        t["isHidden"].alias("IsHidden"), t["storageMode"].alias("StorageMode"),
        array_count(t.columns).alias("ColumnCount"), array_count(t["measures"]).alias("MeasureCount"),
        array_count(t["source"]).alias("SourceExpressionCount")).distinct()


def dataset_columns(datasets: DataFrame) -> DataFrame:
    c = F.col("c")
    return _tables(datasets).select("WorkspaceId", "DatasetId", "DatasetName", "TableName",
                                    F.explode("t.columns").alias("c")).select(
        "WorkspaceId", "DatasetId", "DatasetName", "TableName",
        composite_key("DatasetId", "TableName").alias("DatasetTableKey"),
        composite_key("DatasetId", "TableName", c["name"]).alias("ColumnKey"),
        c["name"].alias("ColumnName"), c["dataType"].alias("DataType"), c["columnType"].alias("ColumnType"),
        c["isHidden"].alias("IsHidden"), c["expression"].alias("Expression"))


def dataset_measures(datasets: DataFrame) -> DataFrame:
    m = F.col("m")
    return _tables(datasets).select("DatasetId", "TableName", F.explode("t.measures").alias("m")) \
        .select("DatasetId", composite_key("DatasetId", "TableName").alias("DatasetTableKey"),
                composite_key("DatasetId", "TableName", m["name"]).alias("MeasureKey"),
                "TableName", m["name"].alias("MeasureName"), m["isHidden"].alias("IsHidden"),
                m["expression"].alias("Expression"))


def dataset_expressions(datasets: DataFrame) -> DataFrame:
    e = F.col("e")
    return datasets.select("WorkspaceId", "WorkspaceName", "DatasetId", "DatasetName",
                           F.explode("d.expressions").alias("e")).select(
        "WorkspaceId", "WorkspaceName", "DatasetId", "DatasetName",
        composite_key("DatasetId", e["name"]).alias("DatasetExpressionKey"),
        e["name"].alias("ExpressionName"), e["description"].alias("Description"))


def _roles(datasets: DataFrame) -> DataFrame:
    return datasets.select("WorkspaceId", "DatasetId", "DatasetName",
                           F.explode("d.roles").alias("r"))


def dataset_roles(datasets: DataFrame) -> DataFrame:
    r = F.col("r")
    return _roles(datasets).select(
        "WorkspaceId", "DatasetId", "DatasetName", r["name"].alias("RoleName"),
        r["modelPermission"].alias("ModelPermission"), array_count(r["members"]).alias("MemberCount"),
        array_count(r["tablePermissions"]).alias("TablePermissionCount"))


def dataset_role_members(datasets: DataFrame) -> DataFrame:
    m = F.col("m")
    return _roles(datasets).select("WorkspaceId", "DatasetId", "DatasetName",
                                   F.col("r.name").alias("RoleName"),
                                   F.explode("r.members").alias("m")).select(
        "WorkspaceId", "DatasetId", "DatasetName", "RoleName", m["memberId"].alias("MemberId"),
        m["memberName"].alias("MemberName"), m["memberType"].alias("MemberType"),
        m["identityProvider"].alias("IdentityProvider"))


def role_table_permissions(datasets: DataFrame) -> DataFrame:
    p = F.col("p")
    return _roles(datasets).select("DatasetId", F.col("r.name").alias("RoleName"),
                                   F.explode("r.tablePermissions").alias("p")).select(
        "DatasetId", "RoleName", p["name"].alias("TableName"),
        p["filterExpression"].alias("FilterExpression"))


def refresh_schedules(datasets: DataFrame) -> DataFrame:
    s = F.col("d.refreshSchedule")
    return datasets.where(s.isNotNull()).select(
        "DatasetId", "DatasetName", s["enabled"].alias("RefreshScheduleEnabled"),
        s["localTimeZoneId"].alias("LocalTimeZoneId"), s["notifyOption"].alias("NotifyOption"))


def refresh_schedule_days(datasets: DataFrame) -> DataFrame:
    return datasets.select("DatasetId", "DatasetName",
                           F.explode("d.refreshSchedule.days").alias("RefreshScheduleDay")) \
        .withColumn("DatasetRefreshScheduleDayKey", composite_key("DatasetId", "RefreshScheduleDay"))


def refresh_schedule_times(datasets: DataFrame) -> DataFrame:
    return datasets.select("DatasetId", "DatasetName",
                           F.explode("d.refreshSchedule.times").alias("RefreshScheduleTime")) \
        .withColumn("DatasetRefreshScheduleTimeKey", composite_key("DatasetId", "RefreshScheduleTime"))


def upstream_dataset_links(datasets: DataFrame) -> DataFrame:
    u = F.col("u")
    return datasets.select("WorkspaceId", "DatasetId", F.explode("d.upstreamDatasets").alias("u")) \
        .select("WorkspaceId", "DatasetId", u["groupId"].alias("UpstreamWorkspaceId"),
                u["targetDatasetId"].alias("UpstreamDatasetId"))


def dashboard_tiles(current: DataFrame) -> DataFrame:
    t = F.col("t")
    return _artifacts(current, "dashboards", keep_null=False) \
        .select("WorkspaceId", F.col("a.id").alias("DashboardId"), F.explode("a.tiles").alias("t")) \
        .select("WorkspaceId", "DashboardId", t["id"].alias("TileId"), t["title"].alias("TileTitle"),
                t["reportId"].alias("ReportId"), t["datasetId"].alias("DatasetId"))


def artifact_relations(current: DataFrame) -> DataFrame:
    r = F.col("r")
    return _artifacts(current, "Notebook", keep_null=False) \
        .select("WorkspaceId", F.col("a.id").alias("ArtifactId"), F.explode("a.relations").alias("r")) \
        .select("WorkspaceId", "ArtifactId", r["dependentOnArtifactId"].alias("DependentOnArtifactId"),
                r["relationType"].alias("RelationType"), r["workspaceId"].alias("RelatedWorkspaceId"))


# ---------------------------------------------------------------- data sources

def datasource_instances(scans: DataFrame) -> DataFrame:
    """Newest instance per data-source id over every scan file, connection fields parsed."""
    inst = scans.select("source_file", snapshot_date("source_file").alias("SnapshotDate"),
                        F.posexplode("datasourceInstances").alias("pos", "i")) \
        .withColumn("DatasourceInstanceId", F.col("i.datasourceId"))
    inst = drop_blank_keys(inst, "DatasourceInstanceId")
    current = latest_per_key(inst, ["DatasourceInstanceId"], ["SnapshotDate", "source_file", "pos"])
    conn = connection_fields(F.col("i.connectionDetails"))
    return current.select(
        "DatasourceInstanceId", F.col("i.datasourceType").alias("DatasourceType"),
        F.col("i.gatewayId").alias("GatewayId"), *[v.alias(k) for k, v in conn.items()],
        "SnapshotDate")


def scan_dataset_usages(scans: DataFrame) -> DataFrame:
    """Every dataset-to-source usage of every entry of every file (not only current).

    A usage that names no instance has a null ``DatasourceInstanceId``."""
    entries = scan_entries(scans)
    ds = entries.select("source_file", "ws_pos", "SnapshotDate",
                        F.col("ws.id").alias("WorkspaceId"), F.col("ws.name").alias("WorkspaceName"),
                        F.posexplode("ws.datasets").alias("ds_pos", "d")) \
        .withColumn("DatasetId", F.col("d.id"))
    ds = drop_blank_keys(ds, "DatasetId")
    return ds.select("source_file", "ws_pos", "ds_pos", "SnapshotDate", "WorkspaceId",
                     "WorkspaceName", "DatasetId", F.col("d.name").alias("DatasetName"),
                     F.posexplode("d.datasourceUsages").alias("u_pos", "u")) \
        .withColumn("DatasourceInstanceId", F.col("u.datasourceInstanceId"))


def datasource_usages(scans: DataFrame) -> DataFrame:
    """Keyed dataset-to-source edges per snapshot date over every scan."""
    usages = scan_dataset_usages(scans).where(F.col("DatasourceInstanceId").isNotNull()).select(
        "DatasetId", "DatasourceInstanceId", "SnapshotDate", "source_file", "ws_pos", "ds_pos",
        "u_pos", "WorkspaceId", "WorkspaceName", "DatasetName")
    keys = ["DatasetId", "DatasourceInstanceId", "SnapshotDate"]
    picked = latest_per_key(usages, keys, ["source_file", "ws_pos", "ds_pos", "u_pos"])
    return picked.select(
        "WorkspaceId", "WorkspaceName", "DatasetId", "DatasetName", "DatasourceInstanceId",
        composite_key("DatasetId", "DatasourceInstanceId").alias("DatasetDatasourceUsageKey"),
        "SnapshotDate")


# ---------------------------------------------------------------- history and pairs

def workspace_dataset_pairs(scans: DataFrame) -> DataFrame:
    pairs = scan_entries(scans).select(F.col("ws.id").alias("WorkspaceId"),
                                       F.explode("ws.datasets.id").alias("DatasetId"))
    return drop_blank_keys(pairs.where(F.col("WorkspaceId").isNotNull()), "DatasetId").distinct()


def _history_tables(scans: DataFrame) -> DataFrame:
    entries = scan_entries(scans)
    ds = entries.select("source_file", "ws_pos", "SnapshotDate",
                        F.posexplode("ws.datasets").alias("ds_pos", "d")) \
        .withColumn("DatasetId", F.col("d.id"))
    ds = drop_blank_keys(ds, "DatasetId")
    return ds.select("source_file", "ws_pos", "ds_pos", "SnapshotDate", "DatasetId",
                     F.posexplode("d.tables").alias("t_pos", "t")) \
        .withColumn("TableName", F.col("t.name"))


def _history_key() -> Column:
    """``<dataset>-<table>-yyyyMMdd``; null when a part is null."""
    return F.concat(F.col("DatasetId"), F.lit("-"), F.col("TableName"), F.lit("-"),
                    F.date_format("SnapshotDate", "yyyyMMdd"))


def schema_history(scans: DataFrame) -> dict[str, DataFrame]:
    """Dated history of model tables (one row per dataset, table and date) and the
    undeduplicated dated histories of their columns and measures."""
    tables = _history_tables(scans)
    keyed = tables.select("DatasetId", "TableName", "SnapshotDate", "source_file", "ws_pos",
                          "ds_pos", "t_pos", array_count("t.columns").alias("ColumnCount"),
                          array_count("t.measures").alias("MeasureCount"))
    keys = ["DatasetId", "TableName", "SnapshotDate"]
    picked = latest_per_key(keyed, keys, ["source_file", "ws_pos", "ds_pos", "t_pos"],
                            drop_null_keys=False)
    history_key = _history_key()
    table_history = picked.select(history_key.alias("HistoryKey"), *keys, "ColumnCount",
                                  "MeasureCount")
    cols = tables.select("DatasetId", "TableName", "SnapshotDate", F.explode("t.columns").alias("c")) \
        .select(_history_key().alias("HistoryKey"),
                "DatasetId", "TableName", "SnapshotDate", F.col("c.name").alias("ColumnName"),
                F.col("c.dataType").alias("DataType"), F.col("c.columnType").alias("ColumnType"),
                F.col("c.isHidden").alias("IsHidden"), F.col("c.expression").alias("Expression"))
    measures = tables.select("DatasetId", "TableName", "SnapshotDate",
                             F.explode("t.measures").alias("m")) \
        .select(_history_key().alias("HistoryKey"),
                "DatasetId", "TableName", "SnapshotDate", F.col("m.name").alias("MeasureName"),
                F.col("m.isHidden").alias("IsHidden"), F.col("m.expression").alias("Expression"))
    return {"tables_history": table_history, "columns_history": cols, "measures_history": measures}


def catalog_artifact_split(scans: DataFrame) -> dict[str, DataFrame]:
    """One table per array field of a workspace entry, named by the field.

    Kinds come from the schema, so array fields a later scan adds become
    tables too. Each table: source_file, WorkspaceId, kind, pos, ArtifactId
    and the element struct ``artifact``.
    """
    entries = scan_entries(scans)
    ws_type = entries.schema["ws"].dataType
    out = {}
    for kind in array_fields(ws_type):
        el_type = ws_type[kind].dataType.elementType
        has_id = isinstance(el_type, T.StructType) and "id" in el_type.fieldNames()
        exploded = entries.select("source_file", F.col("ws.id").alias("WorkspaceId"),
                                  F.posexplode(F.col("ws").getField(kind)).alias("pos", "artifact"))
        artifact_id = F.col("artifact.id") if has_id else F.lit(None).cast("string")
        out[kind] = exploded.select("source_file", "WorkspaceId", F.lit(kind).alias("kind"),
                                    F.col("pos").cast("int").alias("pos"),
                                    artifact_id.cast("string").alias("ArtifactId"), "artifact")
    return out


def artifact_split_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All artifact rows of the per-kind tables, without the element payload."""
    cols = ["source_file", "WorkspaceId", "kind", "pos", "ArtifactId"]
    parts = [t.select(*cols) for t in tables.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- the curated family

CURATED_TABLES = (
    "catalog_workspaces", "catalog_datasets", "catalog_reports", "catalog_dashboards",
    "catalog_dataflows", "catalog_datamarts", "dataset_tables", "dataset_columns",
    "dataset_measures", "dataset_expressions", "dataset_roles", "dataset_role_members",
    "refresh_schedules", "refresh_schedule_days", "refresh_schedule_times",
    "datasource_instances", "datasource_usages",
)


def curated_catalog(scans: DataFrame, current: DataFrame | None = None) -> dict[str, DataFrame]:
    """All seventeen curated catalog tables from one scan input."""
    current = current if current is not None else current_entries(scans)
    datasets = current_datasets(current)
    return {
        "catalog_workspaces": catalog_workspaces(current),
        "catalog_datasets": catalog_datasets(datasets),
        "catalog_reports": catalog_reports(current),
        "catalog_dashboards": catalog_dashboards(current),
        "catalog_dataflows": catalog_dataflows(current),
        "catalog_datamarts": catalog_datamarts(current),
        "dataset_tables": dataset_tables(datasets),
        "dataset_columns": dataset_columns(datasets),
        "dataset_measures": dataset_measures(datasets),
        "dataset_expressions": dataset_expressions(datasets),
        "dataset_roles": dataset_roles(datasets),
        "dataset_role_members": dataset_role_members(datasets),
        "refresh_schedules": refresh_schedules(datasets),
        "refresh_schedule_days": refresh_schedule_days(datasets),
        "refresh_schedule_times": refresh_schedule_times(datasets),
        "datasource_instances": datasource_instances(scans),
        "datasource_usages": datasource_usages(scans),
    }


# ---------------------------------------------------------------- governance reports

def governance_measures(t: Mapping[str, DataFrame]) -> DataFrame:
    """The ten catalog governance measures, one row.

    Each measure is a one-row aggregate of its table, placed into the result
    as a scalar subquery; no row-level join happens.
    """
    spark = t["catalog_workspaces"].sparkSession
    reports, datasets = t["catalog_reports"], t["catalog_datasets"]
    labelled = F.col("SensitivityLabelId").isNotNull()
    measures = {
        "catalog_workspaces": t["catalog_workspaces"].agg(distinct_with_null("WorkspaceId")),
        "catalog_reports": reports.agg(distinct_with_null("ReportId")),
        "catalog_datasets": datasets.agg(distinct_with_null("DatasetId")),
        "semantic_tables": t["dataset_tables"].agg(F.count(F.lit(1)).cast("bigint")),
        "columns": t["dataset_columns"].agg(F.count(F.lit(1)).cast("bigint")),
        "rls_roles": t["dataset_roles"].agg(F.count(F.lit(1)).cast("bigint")),
        "rls_members": t["dataset_role_members"].agg(F.count(F.lit(1)).cast("bigint")),
        "datasets_with_rls": datasets.agg(distinct_with_null_if(F.col("RoleCount") > 0, "DatasetId")),
        "reports_with_label": reports.agg(distinct_with_null_if(labelled, "ReportId")),
        "datasets_with_label": datasets.agg(distinct_with_null_if(labelled, "DatasetId")),
    }
    return spark.range(1).select(*[m.scalar().alias(name) for name, m in measures.items()])


ESTATE_KINDS = (
    ("workspace", "catalog_workspaces"), ("report", "catalog_reports"),
    ("dashboard", "catalog_dashboards"), ("dataflow", "catalog_dataflows"),
    ("datamart", "catalog_datamarts"), ("dataset", "catalog_datasets"),
    ("table", "dataset_tables"), ("column", "dataset_columns"), ("measure", "dataset_measures"),
)


def estate_overview(t: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the current catalog tables, one row per item kind (0 when empty)."""
    parts = [t[src].agg(F.count(F.lit(1)).cast("bigint").alias("item_count"))
                   .select(F.lit(kind).alias("item_kind"), "item_count")
             for kind, src in ESTATE_KINDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def workspace_inventory(workspaces: DataFrame) -> DataFrame:
    return workspaces.groupBy("State", "WorkspaceType").agg(
        F.count(F.lit(1)).cast("bigint").alias("workspace_count"),
        *[F.sum(c).cast("bigint").alias(n) for c, n in (
            ("ReportCount", "report_count"), ("DatasetCount", "dataset_count"),
            ("DashboardCount", "dashboard_count"), ("DataflowCount", "dataflow_count"),
            ("DatamartCount", "datamart_count"))])


def _count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def model_complexity(t: Mapping[str, DataFrame], datasets: DataFrame) -> DataFrame:
    """Tables, columns, measures and dependent reports per current dataset.

    Each child is aggregated to one row per key first, so the joins are
    key-to-key and never multiply rows. ``datasets`` is ``current_datasets``,
    whose table arrays give the measure counts per workspace and dataset.
    """
    ds = t["catalog_datasets"].select("WorkspaceId", "DatasetId", "DatasetName")
    keys = ["WorkspaceId", "DatasetId"]
    tables = _count_by(t["dataset_tables"], keys, "table_count")
    cols = _count_by(t["dataset_columns"], keys, "column_count")
    measures = _tables(datasets).groupBy(*keys).agg(
        F.sum(array_count("t.measures")).cast("bigint").alias("measure_count"))
    reports = _count_by(t["catalog_reports"].where(F.col("DatasetId").isNotNull()), ["DatasetId"],
                        "report_count")
    out = ds.join(tables, keys, "left").join(cols, keys, "left").join(measures, keys, "left") \
        .join(reports, ["DatasetId"], "left")
    return out.select("WorkspaceId", "DatasetId", "DatasetName",
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("table_count", "column_count", "measure_count", "report_count")])


def refresh_slots(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every weekday and time of the enabled schedules, with dataset and zone; repeated schedules repeat their rows."""
    enabled = t["refresh_schedules"].where(F.col("RefreshScheduleEnabled"))
    days = t["refresh_schedule_days"].select("DatasetId", "RefreshScheduleDay")
    times = t["refresh_schedule_times"].select("DatasetId", "RefreshScheduleTime")
    return enabled.select("DatasetId", "LocalTimeZoneId").join(days, "DatasetId").join(times, "DatasetId")


def refresh_schedule_load(t: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct datasets with an enabled schedule per zone, weekday and time."""
    return refresh_slots(t).groupBy("LocalTimeZoneId", "RefreshScheduleDay", "RefreshScheduleTime").agg(
        F.count_distinct("DatasetId").cast("bigint").alias("dataset_count"))


# ---------------------------------------------------------------- jobs over a feed root

def run_scan_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return scan_workspaces(_scans(spark, root))


def run_latest_workspace_scans(spark: SparkSession, root: str) -> DataFrame:
    return latest_workspace_scans(_scans(spark, root), "workspace")


def _current(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Current entries; with ``fields``, only those entry fields are read."""
    return current_entries(_scans(spark, root), list(fields) if fields else None)


def _artifact_entries(spark: SparkSession, root: str, field: str) -> DataFrame:
    """Current entries with only what ``_artifacts`` reads for one array field."""
    return _current(spark, root, "name", "type", field)


def _datasets(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Current datasets with id, name and the named fields only."""
    paths = ["source_file", "workspaces.id", "workspaces.name", "workspaces.type"]
    paths += [f"workspaces.datasets.{field}" for field in ("id", "name", *fields)]
    return current_datasets(current_entries(read_table(spark, root, "catalog_scans", paths)))


#: Dataset fields that ``catalog_datasets`` reads; of counted arrays, one field of each element.
DATASET_FIELDS = (
    "configuredBy", "configuredById", "modifiedBy", "createdDate", "modifiedDateTime", "targetStorageMode", "contentProviderType",
    "isRefreshable", "isEffectiveIdentityRequired", "isEffectiveIdentityRolesRequired", "sensitivityLabel", "endorsementDetails",
    "tables.name", "roles.name", "datasourceUsages.datasourceInstanceId",
)


def run_catalog_workspaces(spark, root):
    return catalog_workspaces(_current(spark, root, *WORKSPACE_FIELDS))


def run_catalog_datasets(spark, root):
    return catalog_datasets(_datasets(spark, root, *DATASET_FIELDS))


def run_catalog_reports(spark, root):
    return catalog_reports(_artifact_entries(spark, root, "reports"))


def run_catalog_dashboards(spark, root):
    return catalog_dashboards(_artifact_entries(spark, root, "dashboards"))


def run_catalog_dataflows(spark, root):
    return catalog_dataflows(_artifact_entries(spark, root, "dataflows"))


def run_catalog_datamarts(spark, root):
    return catalog_datamarts(_artifact_entries(spark, root, "datamarts"))


def run_dataset_tables(spark, root):
    return dataset_tables(_datasets(spark, root, "tables.name", "tables.isHidden", "tables.storageMode",
                                    "tables.columns.name", "tables.measures.name", "tables.source"))


def run_dataset_columns(spark, root):
    return dataset_columns(_datasets(spark, root, "tables.name", "tables.columns"))


def run_dataset_measures(spark, root):
    return dataset_measures(_datasets(spark, root, "tables.name", "tables.measures"))


def run_dataset_expressions(spark, root):
    return dataset_expressions(_datasets(spark, root, "expressions.name", "expressions.description"))


def run_dataset_roles(spark, root):
    return dataset_roles(_datasets(spark, root, "roles.name", "roles.modelPermission", "roles.members.memberId",
                                   "roles.tablePermissions.name"))


def run_dataset_role_members(spark, root):
    return dataset_role_members(_datasets(spark, root, "roles.name", "roles.members"))


def run_refresh_schedules(spark, root):
    return refresh_schedules(_datasets(spark, root, "refreshSchedule"))


def run_refresh_schedule_days(spark, root):
    return refresh_schedule_days(_datasets(spark, root, "refreshSchedule.days"))


def run_refresh_schedule_times(spark, root):
    return refresh_schedule_times(_datasets(spark, root, "refreshSchedule.times"))


def run_datasource_instances(spark, root):
    return datasource_instances(_scans(spark, root))


def run_datasource_usages(spark, root):
    return datasource_usages(_scans(spark, root))


def run_dashboard_tiles(spark, root):
    return dashboard_tiles(_artifact_entries(spark, root, "dashboards"))


def run_artifact_relations(spark, root):
    return artifact_relations(_artifact_entries(spark, root, "Notebook"))


def run_upstream_dataset_links(spark, root):
    return upstream_dataset_links(_datasets(spark, root, "upstreamDatasets"))


def run_role_table_permissions(spark, root):
    return role_table_permissions(_datasets(spark, root, "roles.name", "roles.tablePermissions"))


def run_workspace_dataset_pairs(spark, root):
    return workspace_dataset_pairs(_scans(spark, root))


#: Job of each curated table; each reads its own fields only.
TABLE_JOBS = {
    "catalog_workspaces": run_catalog_workspaces, "catalog_datasets": run_catalog_datasets, "catalog_reports": run_catalog_reports,
    "catalog_dashboards": run_catalog_dashboards, "catalog_dataflows": run_catalog_dataflows, "catalog_datamarts": run_catalog_datamarts,
    "dataset_tables": run_dataset_tables, "dataset_columns": run_dataset_columns, "dataset_measures": run_dataset_measures,
    "dataset_expressions": run_dataset_expressions, "dataset_roles": run_dataset_roles,
    "dataset_role_members": run_dataset_role_members, "refresh_schedules": run_refresh_schedules,
    "refresh_schedule_days": run_refresh_schedule_days, "refresh_schedule_times": run_refresh_schedule_times,
    "datasource_instances": run_datasource_instances, "datasource_usages": run_datasource_usages,
}


def _curated(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return {name: TABLE_JOBS[name](spark, root) for name in names}


def run_governance_measures(spark, root):
    return governance_measures(_curated(spark, root, "catalog_workspaces", "catalog_reports", "catalog_datasets", "dataset_tables",
                                        "dataset_columns", "dataset_roles", "dataset_role_members"))


def run_estate_overview(spark, root):
    return estate_overview(_curated(spark, root, *(name for _, name in ESTATE_KINDS)))


def run_workspace_inventory(spark, root):
    return workspace_inventory(catalog_workspaces(_current(spark, root, *WORKSPACE_FIELDS)))


def run_model_complexity(spark, root):
    tables = _curated(spark, root, "catalog_datasets", "catalog_reports", "dataset_tables", "dataset_columns")
    return model_complexity(tables, _datasets(spark, root, "tables.name", "tables.measures.name"))


def run_refresh_slots(spark, root):
    return refresh_slots(_curated(spark, root, "refresh_schedules", "refresh_schedule_days", "refresh_schedule_times"))


def run_refresh_schedule_load(spark, root):
    return refresh_schedule_load(_curated(spark, root, "refresh_schedules", "refresh_schedule_days", "refresh_schedule_times"))
