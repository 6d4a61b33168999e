"""Usage of the current estate: audit events joined to the current catalog.

These reports answer which reports nobody opens and which workspaces sit
idle. Events are de-duplicated by ``Id`` first (the same rule as every
activity report), aggregated per artifact or workspace with partial
aggregation (a busy report or workspace collapses map-side before the
shuffle), and only then joined to the current catalog rows. The aggregated
side has at most one row per artifact or workspace, so the join is between
two catalog-sized inputs whatever the event volume; adaptive execution
broadcasts whichever side it measures as small.

Items with no events keep a row with zero counts and a null last time, so
"never used" shows instead of disappearing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import elapsed_days
from tenantlens.plans.activity import distinct_events, reporting_instant
from tenantlens.plans.catalog import catalog_reports, current_entries
from tenantlens.sources.tables import read_table

VIEW_ACTIVITY = "ViewReport"

# Recency buckets of a report's last view.
VIEWED_RECENTLY = "Viewed last 30 days"
NOT_VIEWED_LATELY = "Not viewed 31-90 days"
NOT_VIEWED_LONG = "Not viewed 90+ days"
NEVER_VIEWED = "Never viewed"

# Recency buckets of a workspace's last event.
WORKSPACE_ACTIVE = "Active last 30 days"
WORKSPACE_LAPSED = "Inactive 31-90 days"
WORKSPACE_LONG_LAPSED = "Inactive 90+ days"
WORKSPACE_NO_ACTIVITY = "No activity"


def _bucket(days: Column, recent: str, lapsed: str, long_lapsed: str, never: str) -> Column:
    return (F.when(days.isNull(), F.lit(never))
            .when(days <= 30, F.lit(recent))
            .when(days <= 90, F.lit(lapsed))
            .otherwise(F.lit(long_lapsed)))


def report_usage(events: DataFrame, reports: DataFrame, as_of=None) -> DataFrame:
    """Per current report: view events, distinct viewers, last view, whole days
    since it and a recency bucket. Reports never viewed show zero views.

    A view is a ``ViewReport`` event whose ``ArtifactId`` is the report id;
    events without a parseable time or after ``as_of`` are not counted.
    """
    at = reporting_instant(events, as_of)
    ev = distinct_events(events, ["Activity", "ArtifactId", "UserId"])
    views = ev.where((F.col("Activity") == VIEW_ACTIVITY) & F.col("ArtifactId").isNotNull()
                     & (F.col("ts") <= at))
    per_report = views.groupBy(F.col("ArtifactId").alias("ReportId")).agg(
        F.count(F.lit(1)).cast("bigint").alias("ViewCount"),
        F.count_distinct("UserId").cast("bigint").alias("DistinctViewers"),
        F.max("ts").alias("LastViewed"))
    joined = reports.select("WorkspaceId", "WorkspaceName", "ReportId", "ReportName", "DatasetId") \
        .join(per_report, "ReportId", "left")
    return joined.select(
        "WorkspaceId", "WorkspaceName", "ReportId", "ReportName", "DatasetId",
        F.coalesce("ViewCount", F.lit(0)).cast("bigint").alias("ViewCount"),
        F.coalesce("DistinctViewers", F.lit(0)).cast("bigint").alias("DistinctViewers"),
        "LastViewed",
        elapsed_days("LastViewed", at).alias("DaysSinceLastView"),
    ).withColumn("UsageStatus", _bucket(F.col("DaysSinceLastView"), VIEWED_RECENTLY, NOT_VIEWED_LATELY,
                                        NOT_VIEWED_LONG, NEVER_VIEWED))


def workspace_activity(events: DataFrame, workspaces: DataFrame, as_of=None) -> DataFrame:
    """Per current workspace: events, failed events, distinct users, last event,
    whole days since it and a recency bucket. Idle workspaces show zeros.

    Events without a parseable time or after ``as_of`` are not counted.
    """
    at = reporting_instant(events, as_of)
    ev = distinct_events(events, ["IsSuccess", "UserId", "WorkspaceId"])
    ev = ev.where(F.col("WorkspaceId").isNotNull() & (F.col("ts") <= at))
    per_ws = ev.groupBy("WorkspaceId").agg(
        F.count(F.lit(1)).cast("bigint").alias("EventCount"),
        F.count_if(~F.coalesce(F.col("IsSuccess"), F.lit(False))).cast("bigint").alias("FailedCount"),
        F.count_distinct("UserId").cast("bigint").alias("DistinctUsers"),
        F.max("ts").alias("LastActivity"))
    joined = workspaces.select("WorkspaceId", "WorkspaceName", "WorkspaceType", "State", "CapacityId") \
        .join(per_ws, "WorkspaceId", "left")
    return joined.select(
        "WorkspaceId", "WorkspaceName", "WorkspaceType", "State", "CapacityId",
        F.coalesce("EventCount", F.lit(0)).cast("bigint").alias("EventCount"),
        F.coalesce("FailedCount", F.lit(0)).cast("bigint").alias("FailedCount"),
        F.coalesce("DistinctUsers", F.lit(0)).cast("bigint").alias("DistinctUsers"),
        "LastActivity",
        elapsed_days("LastActivity", at).alias("DaysSinceLastActivity"),
    ).withColumn("ActivityStatus", _bucket(F.col("DaysSinceLastActivity"), WORKSPACE_ACTIVE, WORKSPACE_LAPSED,
                                           WORKSPACE_LONG_LAPSED, WORKSPACE_NO_ACTIVITY))


def current_workspaces(scans: DataFrame) -> DataFrame:
    """Current workspaces: id, name, type, state and capacity (nothing else is read)."""
    current = current_entries(scans, ["name", "type", "state", "capacityId"])
    return current.select("WorkspaceId", F.col("ws.name").alias("WorkspaceName"),
                          F.col("ws.type").alias("WorkspaceType"), F.col("ws.state").alias("State"),
                          F.col("ws.capacityId").alias("CapacityId"))


def run_report_usage(spark: SparkSession, root: str) -> DataFrame:
    scans = read_table(spark, root, "catalog_scans")
    reports = catalog_reports(current_entries(scans, ["name", "type", "reports"]))
    return report_usage(read_table(spark, root, "activity_events"), reports)


def run_workspace_activity(spark: SparkSession, root: str) -> DataFrame:
    scans = read_table(spark, root, "catalog_scans")
    return workspace_activity(read_table(spark, root, "activity_events"), current_workspaces(scans))
