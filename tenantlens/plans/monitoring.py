"""Whether collection and refreshes work as planned, and what refreshes are worth."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.derive import snapshot_date, utc_timestamp
from tenantlens.functions.zones import zone_of_windows_name
from tenantlens.operators.timeline import with_followers
from tenantlens.plans import catalog
from tenantlens.plans.activity import as_timestamp
from tenantlens.sources.tables import read_table

MONITORED_FEEDS = (
    "activity_events", "catalog_scans", "directory_users", "subscribed_skus", "directory_groups", "group_members",
    "dataset_refreshes", "capacities", "gateways", "gateway_datasources", "gateway_checks", "gateway_users",
    "workspace_users", "setting_documents", "capacity_metrics",
)
# Operations that read the data of a semantic model.
USES = ("ViewReport", "ExportReport", "AnalyzeInExcel")


def collection_health(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Files and records that each feed landed on each day, and the days since it last landed any.

    Days run from a feed's first to the latest of all feeds, so a feed that stopped
    shows. Rows without a valid date are counted in one row without a date.
    """
    files = None
    for name, rows in feeds.items():
        counted = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("Feed"), "source_file", "n")
        files = counted if files is None else files.unionByName(counted)
    landed = files.groupBy("Feed", snapshot_date("source_file").alias("landed")).agg(
        F.count("source_file").alias("files"), F.sum("n").alias("records"))
    # One row per feed and day from here on. Each is repeated until the feed lands again.
    in_feed = Window.partitionBy("Feed", F.col("landed").isNull()).orderBy("landed")
    until = F.coalesce(F.date_sub(F.lead("landed").over(in_feed), 1), F.max("landed").over(Window.partitionBy()))
    days = landed.withColumn("until", until).select("*", F.explode_outer(F.sequence("landed", "until")).alias("SnapshotDate"))
    silent = F.datediff("SnapshotDate", "landed")
    on_day = lambda column: F.when(F.coalesce(silent, F.lit(0)) == 0, F.col(column)).otherwise(0).cast("bigint")
    return days.select("Feed", "SnapshotDate", on_day("files").alias("Files"), on_day("records").alias("Records"), silent.alias("SilentDays"))


def _change(at: Column, by: int, started: Column, micros: Column) -> Column:
    return F.struct(at.alias("at"), F.lit(by).alias("change"), started.cast("bigint").alias("started"), micros.cast("bigint").alias("micros"))


def refresh_concurrency(refreshes: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Refreshes under way on each capacity in each hour: how many, at most at once, and for how long.

    ``workspaces`` gives the CapacityId of each WorkspaceId. A run is split at full
    hours, so the running count of a busy capacity is made hour by hour.
    """
    runs = refreshes.select("id", "workspace_id", "startTime", "endTime").distinct().select(
        F.col("workspace_id").alias("WorkspaceId"), utc_timestamp("startTime").alias("start"), utc_timestamp("endTime").alias("end")).where("end > start")
    hours = F.expr("sequence(date_trunc('HOUR', start), date_trunc('HOUR', end - interval 1 microsecond), interval 1 hour)")
    parts = runs.join(workspaces.select("WorkspaceId", "CapacityId"), "WorkspaceId", "left").select(
        "CapacityId", "start", "end", F.explode(hours).alias("HourStart"))
    begin, stop = F.greatest("start", "HourStart"), F.least("end", F.col("HourStart") + F.expr("interval 1 hour"))
    started = (F.col("start") >= F.col("HourStart")).cast("int")
    changes = parts.select("CapacityId", "HourStart", F.inline(F.array(
        _change(begin, 1, started, F.unix_micros(stop) - F.unix_micros(begin)), _change(stop, -1, F.lit(0), F.lit(0)))))
    instants = changes.groupBy("CapacityId", "HourStart", "at").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("runs"), F.sum("started").alias("started"), F.sum("micros").alias("micros"))
    in_hour = Window.partitionBy("CapacityId", "HourStart").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return instants.withColumn("running", F.sum("change").over(in_hour)).groupBy("CapacityId", "HourStart").agg(
        F.sum("runs").alias("Runs"), F.sum("started").alias("StartedRuns"), F.max("running").alias("PeakRuns"), (F.sum("micros") / 1e6).alias("RunSeconds"))


def missed_refreshes(slots: DataFrame, refreshes: DataFrame, start, end) -> DataFrame:
    """Planned refresh times of each model between two instants, and those at which no scheduled refresh started.

    ``slots`` has DatasetId, LocalTimeZoneId (a Windows name), RefreshScheduleDay (an
    English weekday) and RefreshScheduleTime (HH:mm). A refresh may start late, but
    before the next planned time. Local times that the clock skips move later by the
    skipped span; of those that it repeats, the first counts.
    """
    start, end = as_timestamp(start), as_timestamp(end)
    dates = F.filter(F.sequence(F.date_sub(start, 1), F.date_add(end, 1)), lambda date: F.date_format(date, "EEEE") == F.col("RefreshScheduleDay"))
    local = F.try_to_timestamp(F.concat_ws(" ", "date", "RefreshScheduleTime"), F.lit("yyyy-MM-dd HH:mm"))
    planned = slots.where(F.col("RefreshScheduleTime").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]$")) \
        .select("*", F.explode(dates).alias("date")) \
        .select("DatasetId", F.to_utc_timestamp(local, zone_of_windows_name("LocalTimeZoneId")).alias("at")).distinct()
    within = (F.col("at") >= start) & (F.col("at") < end)
    runs = refreshes.where("refreshType = 'Scheduled' and dataset_id is not null").select(
        F.col("dataset_id").alias("DatasetId"), utc_timestamp("startTime").alias("at"))
    missed = F.when(~F.col("followed"), F.col("at"))
    return with_followers(planned.where(within), runs.where(within), "DatasetId").groupBy("DatasetId").agg(
        F.count(F.lit(1)).alias("Slots"), F.count(missed).alias("MissedSlots"), F.max(missed).alias("LastMissed"))


def unread_refreshes(refreshes: DataFrame, events: DataFrame) -> DataFrame:
    """Completed refreshes of each model and their time, and the part that the next refresh replaced before anyone used the data."""
    done = refreshes.where("status = 'Completed'").select("dataset_id", "id", "startTime", "endTime").distinct().select(
        "dataset_id", utc_timestamp("startTime").alias("start"), utc_timestamp("endTime").alias("at")).where("start <= at")
    ends = done.groupBy("dataset_id", "at").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.unix_micros("at") - F.unix_micros("start")).alias("micros"))
    uses = events.where(F.col("IsSuccess") & F.col("Operation").isin(*USES) & F.col("DatasetId").isNotNull()).select(
        F.col("DatasetId").alias("dataset_id"), utc_timestamp("CreationTime").alias("at")).where("at is not null")
    unread = lambda column: F.sum(F.when(F.col("followed"), 0).otherwise(F.col(column)))
    return with_followers(ends, uses, "dataset_id").groupBy("dataset_id").agg(
        F.sum("n").alias("Refreshes"), unread("n").alias("UnreadRefreshes"), (F.sum("micros") / 1e6).alias("RefreshSeconds"),
        (unread("micros") / 1e6).alias("UnreadSeconds"), F.max("last_hit").alias("LastUse"))


# ---------------------------------------------------------------- jobs over a feed root

def run_collection_health(spark: SparkSession, root: str) -> DataFrame:
    return collection_health({name: read_table(spark, root, name).select("source_file") for name in MONITORED_FEEDS})


def run_refresh_concurrency(spark: SparkSession, root: str) -> DataFrame:
    current = catalog.current_entries(read_table(spark, root, "catalog_scans"), ["capacityId"])
    return refresh_concurrency(read_table(spark, root, "dataset_refreshes"), current.select("WorkspaceId", F.col("ws.capacityId").alias("CapacityId")))


def run_missed_refreshes(spark: SparkSession, root: str, start="2025-06-01 00:00:00", end="2025-12-01 00:00:00") -> DataFrame:
    return missed_refreshes(catalog.run_refresh_slots(spark, root), read_table(spark, root, "dataset_refreshes"), start, end)


def run_unread_refreshes(spark: SparkSession, root: str) -> DataFrame:
    return unread_refreshes(read_table(spark, root, "dataset_refreshes"), read_table(spark, root, "activity_events"))
