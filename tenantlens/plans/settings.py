"""The tenant's admin settings: one row per setting and day, and what changed between days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import snapshot_date
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.sources.tables import read_table


def daily_documents(documents: DataFrame) -> DataFrame:
    """(SnapshotDate, source_file, tenantSettings): the greatest file of each day.

    Documents without a valid date or without a settings list are left out.
    """
    dated = documents.select(snapshot_date("source_file").alias("SnapshotDate"), "source_file", "tenantSettings") \
        .where("SnapshotDate is not null and tenantSettings is not null")
    return latest_per_key(dated, ["SnapshotDate"], ["source_file", F.to_json("tenantSettings")])


def _group_ids(groups: str) -> Column:
    """Distinct group ids in a fixed order; a null list is an empty one."""
    ids = F.array_compact(F.transform(groups, lambda g: g["graphId"]))
    return F.coalesce(F.array_sort(F.array_distinct(ids)), F.array().cast("array<string>"))


def tenant_settings(documents: DataFrame) -> DataFrame:
    """One row per setting of each daily document, in the document's order (``Position`` from 0)."""
    s = F.col("s")
    return daily_documents(documents).select(
        "SnapshotDate", F.posexplode("tenantSettings").alias("Position", "s")).where(s.isNotNull()).select(
        "SnapshotDate", F.col("Position").cast("int").alias("Position"), s["settingName"].alias("SettingName"),
        s["title"].alias("Title"), s["tenantSettingGroup"].alias("SettingGroup"), s["enabled"].alias("Enabled"),
        s["canSpecifySecurityGroups"].alias("CanSpecifySecurityGroups"),
        _group_ids("s.enabledSecurityGroups").alias("EnabledGroupIds"),
        _group_ids("s.excludedSecurityGroups").alias("ExcludedGroupIds"),
        s["properties"].alias("Properties"))


def tenant_setting_changes(documents: DataFrame) -> DataFrame:
    """Settings added, removed or changed between each daily document and the one before it.

    A change is another enabled value, or other sets of enabled groups, excluded
    groups or properties; order, repeats and titles do not matter. The list of
    dates that pairs documents has one element a day.
    """
    pairs = F.array_compact(F.transform(
        "Properties", lambda p: F.when(p.isNotNull(), F.struct(p["name"].alias("name"), p["value"].alias("value")))))
    settings = tenant_settings(documents).where("SettingName is not null").select(
        "SnapshotDate", "SettingName", "Position", "Enabled", "EnabledGroupIds", "ExcludedGroupIds",
        F.coalesce(F.sort_array(F.array_distinct(pairs)), F.array().cast("array<struct<name:string,value:string>>")).alias("Pairs"))
    settings = latest_per_key(settings, ["SnapshotDate", "SettingName"], ["Position"])
    settings = settings.select("SnapshotDate", "SettingName", F.struct("Enabled", "EnabledGroupIds", "ExcludedGroupIds", "Pairs").alias("state"))

    dates = daily_documents(documents).agg(F.array_sort(F.collect_set("SnapshotDate")).alias("dates"))
    steps = dates.select("dates", F.posexplode("dates").alias("n", "SnapshotDate")).where("n > 0") \
        .select("SnapshotDate", F.element_at("dates", F.col("n")).alias("PreviousDate"))
    after = settings.join(steps, "SnapshotDate").withColumnRenamed("state", "after")
    before = settings.withColumnsRenamed({"SnapshotDate": "PreviousDate", "state": "before"}).join(steps, "PreviousDate")
    both = after.join(before, ["SettingName", "SnapshotDate", "PreviousDate"], "full")

    none = F.array().cast("array<string>")
    groups_before, groups_after = (F.coalesce(F.col(f"{side}.EnabledGroupIds"), none) for side in ("before", "after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed") \
        .when(~F.col("before").eqNullSafe(F.col("after")), "changed")
    return both.withColumn("Change", change).where("Change is not null").select(
        "SettingName", "SnapshotDate", "PreviousDate", "Change",
        F.col("before.Enabled").alias("EnabledBefore"), F.col("after.Enabled").alias("EnabledAfter"),
        F.size(F.array_except(groups_after, groups_before)).cast("bigint").alias("GroupsAdded"),
        F.size(F.array_except(groups_before, groups_after)).cast("bigint").alias("GroupsRemoved"))


# ---------------------------------------------------------------- jobs over a feed root

def run_tenant_settings(spark: SparkSession, root: str) -> DataFrame:
    return tenant_settings(read_table(spark, root, "setting_documents"))


def run_tenant_setting_changes(spark: SparkSession, root: str) -> DataFrame:
    return tenant_setting_changes(read_table(spark, root, "setting_documents"))
