"""Gateway, data-source and capacity curation, and dependency (impact) reports.

Gateway feeds are small daily snapshots; the current row per id is the
newest snapshot date, then newest file. The impact report links every
dataset-to-source usage of every scan file to the instance listed in the
same file and to the gateway's current definition of that source; the
usage side grows with the catalog, the definitions stay small, so adaptive
execution broadcasts the definitions once it has measured them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import (
    array_count,
    connection_fields,
    json_object_map,
    snapshot_date,
)
from tenantlens.operators.reshape import drop_blank_keys
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.plans import catalog
from tenantlens.sources.sinks import read_jdbc, write_jdbc
from tenantlens.sources.tables import read_table

PASSED_MESSAGES = ("success",)
FAILED_SUFFIX = "cannot connect"


def _with_date(df: DataFrame) -> DataFrame:
    return df.withColumn("SnapshotDate", snapshot_date("source_file"))


def current_rows(df: DataFrame, key: str) -> DataFrame:
    """Newest row per ``key`` by snapshot date, then file; copies collapse."""
    rows = _with_date(df)
    rest = [c for c in rows.columns if c not in (key, "SnapshotDate", "source_file")]
    return latest_per_key(rows, [key], ["SnapshotDate", "source_file", F.to_json(F.struct(*rest))])


def gateway_list(gateways: DataFrame) -> DataFrame:
    return current_rows(gateways, "id").select(
        F.col("id").alias("GatewayId"), F.col("name").alias("GatewayName"),
        F.col("type").alias("GatewayType"), F.col("status").alias("GatewayStatus"), "SnapshotDate")


def gateway_datasource_list(datasources: DataFrame) -> DataFrame:
    return current_rows(datasources, "id").select(
        F.col("id").alias("DatasourceId"), F.col("gatewayId").alias("GatewayId"),
        F.col("datasourceName").alias("DatasourceName"), F.col("datasourceType").alias("DatasourceType"),
        F.col("credentialType").alias("CredentialType"),
        F.col("connectionDetails").alias("ConnectionDetails"), "SnapshotDate")


def datasource_details(datasources: DataFrame) -> DataFrame:
    """Name/value pairs of each source's connection-details object, per snapshot."""
    pairs = _with_date(datasources).select(
        F.col("id").alias("DatasourceId"), F.col("gatewayId").alias("GatewayId"), "SnapshotDate",
        F.explode(json_object_map("connectionDetails")).alias("DetailName", "DetailValue"))
    return pairs.select("DatasourceId", "GatewayId", "DetailName", "DetailValue", "SnapshotDate").distinct()


def datasource_connectivity(checks: DataFrame, gateways: DataFrame) -> DataFrame:
    """One independent status row per source and snapshot: success, or the failure's
    code, inner code and messages followed by 'cannot connect'."""
    rows = _with_date(checks)
    picked = latest_per_key(rows, ["datasourceId", "SnapshotDate"],
                            ["source_file", F.to_json(F.struct("gatewayId", "statusCode", "error"))],
                            drop_null_keys=False)
    passed = F.col("error").isNull() & (F.col("statusCode") < 400)
    inner = F.col("error").getField("pbi.error")
    messages = F.filter(F.transform(inner.getField("details"), lambda d: d.getField("message")),
                        lambda m: m.isNotNull())
    failed_messages = F.concat(F.coalesce(messages, F.array().cast("array<string>")),
                               F.array(F.lit(FAILED_SUFFIX)))
    names = gateway_list(gateways).select("GatewayId", "GatewayName")
    out = picked.select(
        F.col("datasourceId").alias("DatasourceId"), F.col("gatewayId").alias("GatewayId"),
        F.col("statusCode").alias("StatusCode"),
        F.when(passed, F.lit("success")).otherwise(F.coalesce(F.col("error.code"), F.lit("failed")))
        .alias("Status"),
        F.when(passed, F.lit("0")).otherwise(inner.getField("code")).alias("InnerCode"),
        F.when(passed, F.array(*[F.lit(m) for m in PASSED_MESSAGES])).otherwise(failed_messages)
        .alias("Messages"),
        "SnapshotDate")
    return out.join(names, "GatewayId", "left").select(
        "DatasourceId", "GatewayId", "GatewayName", "StatusCode", "Status", "InnerCode", "Messages",
        "SnapshotDate")


def datasource_access(users: DataFrame) -> DataFrame:
    return _with_date(users).select(
        F.col("gatewayId").alias("GatewayId"), F.col("datasourceId").alias("DatasourceId"),
        F.col("id").alias("UserId"), F.col("displayName").alias("DisplayName"),
        F.col("emailAddress").alias("EmailAddress"), F.col("principalType").alias("PrincipalType"),
        F.col("gatewayUserAccessRight").alias("AccessRight"), "SnapshotDate").distinct()


def capacity_list(capacities: DataFrame) -> DataFrame:
    return current_rows(capacities, "id").select(
        F.col("id").alias("CapacityId"), F.col("displayName").alias("CapacityName"),
        F.col("sku").alias("Sku"), F.col("state").alias("State"), F.col("region").alias("Region"),
        F.col("capacityUserAccessRight").alias("CapacityUserAccessRight"),
        array_count("admins").alias("AdminCount"), array_count("users").alias("UserCount"),
        "SnapshotDate")


def capacity_footprint(capacities: DataFrame, scans: DataFrame) -> DataFrame:
    """Current workspaces and their datasets per current capacity (0 when none)."""
    current = catalog.current_entries(scans, ["capacityId", "datasets.id"])
    named = F.filter("ws.datasets", lambda dataset_id: dataset_id != "")
    counts = current.groupBy(F.col("ws.capacityId").alias("CapacityId")).agg(
        F.count(F.lit(1)).alias("workspace_count"), F.sum(array_count(named)).alias("dataset_count"))
    caps = capacity_list(capacities).select("CapacityId", "CapacityName", "Sku", "State")
    out = caps.join(counts, "CapacityId", "left")
    return out.select("CapacityId", "CapacityName", "Sku", "State",
                      F.coalesce("workspace_count", F.lit(0)).cast("bigint").alias("workspace_count"),
                      F.coalesce("dataset_count", F.lit(0)).cast("bigint").alias("dataset_count"))


# ---------------------------------------------------------------- impact

def gateway_impact(scans: DataFrame, datasources: DataFrame) -> DataFrame:
    """Scan usages linked to the same file's instance and to the gateway's current
    source definition, over all snapshots; distinct over all columns.

    A usage without an instance id, or whose instance is not listed, keeps nulls there."""
    usages = catalog.scan_dataset_usages(scans).select(
        "source_file", "SnapshotDate", "WorkspaceName", "DatasetId", "DatasetName", "DatasourceInstanceId")
    inst = scans.select("source_file", F.explode("datasourceInstances").alias("i")).select(
        "source_file", F.col("i.datasourceId").alias("DatasourceInstanceId"),
        F.col("i.datasourceType").alias("DatasourceType"), F.col("i.gatewayId").alias("GatewayId"),
        *[v.alias(k) for k, v in connection_fields(F.col("i.connectionDetails"),
                                                   ["Server", "Database", "Url", "Path"]).items()
          if k != "ConnectionDetails"])
    inst = drop_blank_keys(inst, "DatasourceInstanceId")
    defs = current_rows(datasources, "id").select(
        F.col("id").alias("DatasourceInstanceId"), F.coalesce("name", "datasourceName").alias("GatewayDatasourceName"),
        F.col("datasourceType").alias("GatewayDatasourceType"), F.col("credentialType").alias("CredentialType"),
        F.col("connectionDetails").alias("GatewayConnectionDetails"))
    linked = usages.join(inst, ["source_file", "DatasourceInstanceId"], "left") \
        .join(defs, "DatasourceInstanceId", "left")
    return linked.select(
        "WorkspaceName", "DatasetId", "DatasetName", "DatasourceInstanceId", "DatasourceType", "GatewayId",
        "Server", "Database", "Url", "Path", "GatewayDatasourceName", "GatewayDatasourceType",
        "CredentialType", "GatewayConnectionDetails", "SnapshotDate").distinct()


def source_concentration(impact: DataFrame) -> DataFrame:
    """Distinct dependent datasets per source instance, gateway and URL, in one pass."""
    cells = F.array(*[F.struct(F.lit(g).alias("grouping"), F.col(c).alias("value"))
                      for g, c in (("source", "DatasourceInstanceId"), ("gateway", "GatewayId"),
                                   ("url", "Url"))])
    exploded = impact.select("DatasetId", F.explode(cells).alias("c")) \
        .select("c.grouping", "c.value", "DatasetId").where(F.col("value").isNotNull())
    return exploded.groupBy("grouping", "value").agg(
        F.count_distinct("DatasetId").cast("bigint").alias("dataset_count"))


def gateway_footprint(t: Mapping[str, DataFrame]) -> DataFrame:
    """Per current gateway: users, checks, failed checks, scan instances, sources,
    connection details and dependent datasets. Children aggregate first, then
    join one row per gateway."""
    g = "GatewayId"
    parts = [
        t["datasource_access"].groupBy(g).agg(F.count_distinct("UserId").alias("user_count")),
        t["datasource_connectivity"].groupBy(g).agg(
            F.count(F.lit(1)).alias("check_count"),
            F.count_if(F.col("Status") != "success").alias("failed_check_count")),
        t["datasource_instances"].groupBy(g).agg(F.count(F.lit(1)).alias("instance_count")),
        t["gateway_datasource_list"].groupBy(g).agg(F.count(F.lit(1)).alias("datasource_count")),
        t["datasource_details"].groupBy(g).agg(F.count(F.lit(1)).alias("detail_count")),
        t["gateway_impact"].groupBy(g).agg(F.count_distinct("DatasetId").alias("dataset_count")),
    ]
    out = t["gateway_list"].select(g, "GatewayName")
    for p in parts:
        out = out.join(p.where(F.col(g).isNotNull()), g, "left")
    counts = ["user_count", "check_count", "failed_check_count", "instance_count", "datasource_count",
              "detail_count", "dataset_count"]
    return out.select(g, "GatewayName", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def gateway_tables(gateways: DataFrame, datasources: DataFrame, checks: DataFrame, users: DataFrame,
                   capacities: DataFrame) -> dict[str, DataFrame]:
    """The six curated gateway and capacity tables."""
    return {
        "gateway_list": gateway_list(gateways),
        "gateway_datasource_list": gateway_datasource_list(datasources),
        "datasource_details": datasource_details(datasources),
        "datasource_connectivity": datasource_connectivity(checks, gateways),
        "datasource_access": datasource_access(users),
        "capacity_list": capacity_list(capacities),
    }


# ---------------------------------------------------------------- jobs over a feed root

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _gateway_tables(spark, root):
    return gateway_tables(_t(spark, root, "gateways"), _t(spark, root, "gateway_datasources"),
                          _t(spark, root, "gateway_checks"), _t(spark, root, "gateway_users"),
                          _t(spark, root, "capacities"))


def run_gateway_list(spark, root):
    return gateway_list(_t(spark, root, "gateways"))


def run_gateway_datasource_list(spark, root):
    return gateway_datasource_list(_t(spark, root, "gateway_datasources"))


def run_datasource_details(spark, root):
    return datasource_details(_t(spark, root, "gateway_datasources"))


def run_datasource_connectivity(spark, root):
    return datasource_connectivity(_t(spark, root, "gateway_checks"), _t(spark, root, "gateways"))


def run_datasource_access(spark, root):
    return datasource_access(_t(spark, root, "gateway_users"))


def run_capacity_list(spark, root):
    return capacity_list(_t(spark, root, "capacities"))


# Columns of the capacity list a relational store receives (no lists, no snapshot date).
EXPORT_COLUMNS = ("CapacityId", "CapacityName", "Sku", "State", "Region", "AdminCount", "UserCount")
EXPORT_TABLE = "CAPACITY_LIST"


def export_capacities(spark: SparkSession, capacities: DataFrame, url: str,
                      table: str = EXPORT_TABLE,
                      properties: Mapping[str, str] | None = None) -> DataFrame:
    """Appends the current capacity list to ``table`` over JDBC and reads the table back.

    The table is created on first use and never truncated, so a second export
    doubles every row.
    """
    rows = capacity_list(capacities).select(*EXPORT_COLUMNS)
    write_jdbc(rows, url, table, properties)
    return read_jdbc(spark, url, table, properties)


def run_jdbc_export(spark, root, url: str, table: str = EXPORT_TABLE,
                    properties: Mapping[str, str] | None = None):
    """Exports the capacity list of the tables under ``root`` to the database at ``url``."""
    return export_capacities(spark, _t(spark, root, "capacities"), url, table, properties)


def run_capacity_footprint(spark, root):
    return capacity_footprint(_t(spark, root, "capacities"), _t(spark, root, "catalog_scans"))


def run_gateway_impact(spark, root):
    return gateway_impact(_t(spark, root, "catalog_scans"), _t(spark, root, "gateway_datasources"))


def run_source_concentration(spark, root):
    return source_concentration(run_gateway_impact(spark, root))


def run_gateway_footprint(spark, root):
    t = _gateway_tables(spark, root)
    t["datasource_instances"] = catalog.datasource_instances(_t(spark, root, "catalog_scans"))
    t["gateway_impact"] = run_gateway_impact(spark, root)
    return gateway_footprint(t)
