"""Audit-event reporting: summaries, measures, trends, breakdowns and rollups.

Every report counts *events*, and the landed feed repeats events (exact
copies in one page, replays landed again on a later day). Copies of an ``Id``
normally agree; where they differ, a fixed rule picks one (see
``distinct_events``). Each report first projects the few columns it needs and
drops repeated Ids (a shuffle on ``Id``, which is evenly spread), then
aggregates with Spark's partial/final aggregation. Keys such as a busy
service principal may hold a large share of events; partial aggregation
collapses them on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tenantlens.functions.derive import (
    distinct_with_null,
    elapsed_days,
    recency_status,
    utc_timestamp,
)
from tenantlens.operators.reshape import conform, flatten, flatten_structs
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.sources.tables import read_table

# The 31 reported audit-event columns and their types, in report order.
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("Id", T.StringType()),
    T.StructField("RecordType", T.LongType()),
    T.StructField("CreationTime", T.TimestampType()),
    T.StructField("Operation", T.StringType()),
    T.StructField("OrganizationId", T.StringType()),
    T.StructField("UserType", T.LongType()),
    T.StructField("UserKey", T.StringType()),
    T.StructField("Workload", T.StringType()),
    T.StructField("UserId", T.StringType()),
    T.StructField("ClientIP", T.StringType()),
    T.StructField("Activity", T.StringType()),
    T.StructField("ItemName", T.StringType()),
    T.StructField("WorkSpaceName", T.StringType()),
    T.StructField("DatasetName", T.StringType()),
    T.StructField("CapacityId", T.StringType()),
    T.StructField("CapacityName", T.StringType()),
    T.StructField("WorkspaceId", T.StringType()),
    T.StructField("ObjectId", T.StringType()),
    T.StructField("DatasetId", T.StringType()),
    T.StructField("DataConnectivityMode", T.StringType()),
    T.StructField("ArtifactId", T.StringType()),
    T.StructField("ArtifactName", T.StringType()),
    T.StructField("IsSuccess", T.BooleanType()),
    T.StructField("RequestId", T.StringType()),
    T.StructField("ActivityId", T.StringType()),
    T.StructField("RefreshType", T.StringType()),
    T.StructField("LastRefreshTime", T.TimestampType()),
    T.StructField("ArtifactKind", T.StringType()),
    T.StructField("RefreshEnforcementPolicy", T.LongType()),
    T.StructField("ItemId", T.StringType()),
    T.StructField("BillingType", T.LongType()),
])

# Look-back of a first incremental run, in days.
FIRST_RUN_LOOKBACK_DAYS = 7

def failed() -> Column:
    """An event counts as failed when IsSuccess is false or unknown."""
    return ~F.coalesce(F.col("IsSuccess"), F.lit(False))


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A UTC timestamp literal from text or a datetime (or a column as is)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp(F.lit(value))


def with_event_time(events: DataFrame, source: str = "CreationTime", name: str = "ts") -> DataFrame:
    return events.withColumn(name, utc_timestamp(source))


def distinct_events(events: DataFrame, columns: Sequence[str] = (),
                    time_col: str | None = "CreationTime") -> DataFrame:
    """One row per event ``Id`` with only the requested raw columns, plus ``ts``.

    Copies of an event normally agree. Where rows sharing an Id differ, the
    row kept is the one from the latest landing file, then the greatest by the
    requested columns in name order (null lowest): a deterministic choice,
    independent of partitioning. ``ts`` is the parsed UTC time of
    ``time_col`` (null when it does not parse).
    """
    cols = sorted({c for c in columns if c != "Id"} | ({time_col} if time_col else set()))
    picked = latest_per_key(events.select("Id", "source_file", *cols), ["Id"], ["source_file", *cols])
    out = picked.drop("source_file")
    if time_col:
        out = out.withColumn("ts", utc_timestamp(time_col))
    return out


def end_of_last_event_day(events: DataFrame) -> Column:
    """Midnight UTC after the newest event: the default reporting instant.

    A scalar subquery, evaluated once; reports never read the wall clock.
    """
    newest = events.select(F.max(utc_timestamp("CreationTime")).alias("m"))
    return newest.select(F.date_trunc("DAY", F.col("m")) + F.expr("INTERVAL 1 DAY")).scalar()


def reporting_instant(events: DataFrame, as_of) -> Column:
    """``as_of`` as a timestamp, or the end of the last event day when it is None."""
    return end_of_last_event_day(events) if as_of is None else as_timestamp(as_of)


# ---------------------------------------------------------------- summaries

def user_activity_summary(events: DataFrame, as_of=None) -> DataFrame:
    """Per user: first and last activity, events, distinct workspace and artifact
    names, whole days since the last activity and its recency bucket.

    User ids compare exactly (an upper-cased copy is another user); events
    after ``as_of`` are ignored and null users left out.
    """
    at = reporting_instant(events, as_of)
    ev = distinct_events(events, ["UserId", "WorkSpaceName", "ArtifactName"])
    ev = ev.where(F.col("UserId").isNotNull() & (F.col("ts") <= at))
    summary = ev.groupBy("UserId").agg(
        F.min("ts").alias("FirstActivityDate"),
        F.max("ts").alias("LastActivityDate"),
        F.count(F.lit(1)).alias("ActivityCount"),
        F.count_distinct("WorkSpaceName").alias("DistinctWorkspaces"),
        F.count_distinct("ArtifactName").alias("DistinctArtifacts"),
    )
    # The bucket reads the days column rather than repeating its expression,
    # so the reporting-instant subquery is evaluated once, not once per branch.
    return summary.select(
        "UserId", "FirstActivityDate", "LastActivityDate",
        F.col("ActivityCount").cast("bigint").alias("ActivityCount"),
        F.col("DistinctWorkspaces").cast("bigint").alias("DistinctWorkspaces"),
        F.col("DistinctArtifacts").cast("bigint").alias("DistinctArtifacts"),
        elapsed_days("LastActivityDate", at).alias("DaysSinceLastActivity"),
    ).withColumn("ActivityStatus", recency_status("DaysSinceLastActivity"))


def activity_measures(events: DataFrame, by: Sequence[str] = ("Workload", "ArtifactKind"),
                      as_of=None) -> DataFrame:
    """The sixteen audit-report measures per group of ``by`` (null its own group).

    Distinct counts count null as one value, as the report does.
    """
    at = reporting_instant(events, as_of)
    needed = {"UserId", "WorkspaceId", "ArtifactId", "IsSuccess", "Activity", "RefreshType",
              "ClientIP", "DatasetId", "DatasetName", "CapacityId", "CapacityName", *by}
    ev = distinct_events(events, sorted(needed))
    total = F.count(F.lit(1))
    successful = F.count_if(F.coalesce(F.col("IsSuccess"), F.lit(False)))
    users = distinct_with_null("UserId")
    agg = ev.groupBy(*by).agg(
        total.alias("total_activities"),
        users.alias("unique_users"),
        distinct_with_null("WorkspaceId").alias("distinct_workspaces"),
        distinct_with_null("ArtifactId").alias("distinct_artifacts"),
        successful.alias("successful"),
        F.count_if(failed()).alias("failed"),
        F.count_if(F.coalesce(F.lower("Activity").contains("refresh"), F.lit(False))
                   | F.col("RefreshType").isNotNull()).alias("refresh_activities"),
        F.count_if(F.col("ts") >= at - F.expr("INTERVAL 1 DAY")).alias("last_24h"),
        F.count_if(F.col("ts") >= at - F.expr("INTERVAL 7 DAYS")).alias("last_7d"),
        F.count_if(F.col("ts") >= at - F.expr("INTERVAL 30 DAYS")).alias("last_30d"),
        F.max("ts").alias("last_activity_time"),
        distinct_with_null("ClientIP").alias("unique_client_ips"),
        F.count_if(F.col("DatasetId").isNotNull() | F.col("DatasetName").isNotNull()).alias("dataset_activities"),
        F.count_if(F.col("CapacityId").isNotNull() | F.col("CapacityName").isNotNull()).alias("capacity_activities"),
    )
    counts = ["total_activities", "successful", "failed", "refresh_activities",
              "last_24h", "last_7d", "last_30d", "dataset_activities", "capacity_activities"]
    agg = agg.withColumns({c: F.col(c).cast("bigint") for c in counts})
    return agg.select(
        *by, "total_activities", "unique_users", "distinct_workspaces", "distinct_artifacts",
        "successful", "failed",
        F.try_divide(F.col("successful").cast("double"), F.col("total_activities")).alias("success_rate"),
        "refresh_activities", "last_24h", "last_7d", "last_30d",
        F.try_divide(F.col("total_activities").cast("double"), F.col("unique_users")).alias("avg_per_user"),
        "last_activity_time", "unique_client_ips", "dataset_activities", "capacity_activities",
    )


GRAINS = {"day": "DAY", "week": "WEEK", "month": "MONTH"}


def activity_trend(events: DataFrame, grain: str = "day") -> DataFrame:
    """Events, failed events and distinct users per day, week (from Monday) or month."""
    unit = GRAINS[grain]
    ev = distinct_events(events, ["UserId", "IsSuccess"]).where(F.col("ts").isNotNull())
    return ev.groupBy(F.date_trunc(unit, "ts").alias("period_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.count_if(failed()).cast("bigint").alias("failed_count"),
        F.count_distinct("UserId").cast("bigint").alias("user_count"),
    )


BREAKDOWN_DIMENSIONS = ("Activity", "Operation", "WorkSpaceName", "ArtifactName", "ArtifactKind",
                        "CapacityName", "UserId", "UserType", "ClientIP")
SUCCESS_SPLIT_DIMENSIONS = ("Workload", "Operation")


def activity_breakdowns(events: DataFrame,
                        dimensions: Sequence[str] = BREAKDOWN_DIMENSIONS,
                        split_by_success: Sequence[str] = SUCCESS_SPLIT_DIMENSIONS) -> DataFrame:
    """Event counts per value of each dimension, in one long table.

    One scan: every event emits one (dimension, value) cell per dimension,
    and a single aggregation with map-side combining counts them all.
    """
    cols = sorted(set(dimensions) | set(split_by_success) | {"IsSuccess"})
    ev = distinct_events(events, cols, time_col=None)
    null_bool = F.lit(None).cast("boolean")
    cells = [F.struct(F.lit(d).alias("dimension"), F.lit(False).alias("by_success"),
                      F.col(d).cast("string").alias("value"), null_bool.alias("is_success"))
             for d in dimensions]
    cells += [F.struct(F.lit(d).alias("dimension"), F.lit(True).alias("by_success"),
                       F.col(d).cast("string").alias("value"), F.col("IsSuccess").alias("is_success"))
              for d in split_by_success]
    exploded = ev.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    return (exploded.groupBy("dimension", "by_success", "value", "is_success")
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count")))


def operation_success_matrix(events: DataFrame) -> DataFrame:
    """Success, failure and unknown counts per activity and operation, with
    per-activity subtotals and a grand total (a rollup)."""
    ev = distinct_events(events, ["Activity", "Operation", "IsSuccess"], time_col=None)
    rolled = ev.rollup("Activity", "Operation").agg(
        F.grouping_id().alias("gid"),
        F.count_if(F.col("IsSuccess")).cast("bigint").alias("success_count"),
        F.count_if(~F.col("IsSuccess")).cast("bigint").alias("failure_count"),
        F.count_if(F.col("IsSuccess").isNull()).cast("bigint").alias("unknown_count"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "activity").otherwise("total")
    return rolled.select(level.alias("level"), "Activity", "Operation", "success_count",
                         "failure_count", "unknown_count", "total_count")


def artifact_activity_rollup(events: DataFrame) -> DataFrame:
    """Total and failed events by workspace, artifact kind and artifact, with subtotals."""
    ev = distinct_events(events, ["WorkSpaceName", "ArtifactKind", "ArtifactName", "IsSuccess"],
                         time_col=None)
    rolled = ev.rollup("WorkSpaceName", "ArtifactKind", "ArtifactName").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).cast("bigint").alias("total_events"),
        F.count_if(failed()).cast("bigint").alias("failed_events"),
    )
    level = (F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1)
             .when(F.col("gid") == 3, 2).otherwise(3)).cast("int")
    return rolled.select(level.alias("grouping_level"), "WorkSpaceName", "ArtifactKind",
                         "ArtifactName", "total_events", "failed_events")


def risk_hotspots(events: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` activities and users by failed events, and client addresses by volume.

    Each ranking aggregates, then takes its top ``k`` with a distributed
    ordered limit (every partition keeps its own top ``k`` before the merge),
    so no task ever holds more than ``k`` rows per partition.
    """
    ev = distinct_events(events, ["Activity", "UserId", "ClientIP", "IsSuccess"], time_col=None)

    def ranked(dim: str, metric: Column, cond: Column) -> DataFrame:
        counts = (ev.where(cond).groupBy(F.col(dim).alias("value"))
                  .agg(metric.cast("bigint").alias("metric")).where(F.col("metric") > 0))
        return counts.orderBy(F.col("metric").desc(), F.col("value").asc()).limit(k) \
            .withColumn("dimension", F.lit(dim))

    parts = ranked("Activity", F.count_if(failed()), F.col("Activity").isNotNull()) \
        .unionByName(ranked("UserId", F.count_if(failed()), F.col("UserId").isNotNull())) \
        .unionByName(ranked("ClientIP", F.count(F.lit(1)),
                            F.col("ClientIP").isNotNull() & (F.col("ClientIP") != "")))
    w = F.row_number().over(
        Window.partitionBy("dimension").orderBy(F.col("metric").desc(), F.col("value").asc()))
    return parts.select("dimension", w.cast("int").alias("rank"), "value", "metric")


MONTH_NAME = "MMMM"


def activity_calendar(events: DataFrame) -> DataFrame:
    """Every date from 1 January of the first event year to 31 December of the last.

    The row count is bounded by 366 per year spanned, whatever the event volume.
    """
    bounds = events.select(utc_timestamp("CreationTime").alias("ts")) \
        .agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)))).alias("Date"))
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.month("Date").alias("MonthNo"),
        F.date_format("Date", MONTH_NAME).alias("Month"),
        F.quarter("Date").alias("QuarterNo"),
        F.concat(F.lit("Qtr "), F.quarter("Date").cast("string")).alias("Quarter"),
        F.dayofmonth("Date").alias("Day"),
    )


def activity_by_calendar(events: DataFrame, ts_col: str = "CreationTime") -> DataFrame:
    """Events per year, quarter, month and day of creation or last-refresh time.

    The calendar attributes derive from the date itself, so this is a single
    rollup with no join to a calendar table.
    """
    ev = distinct_events(events, [], time_col=ts_col).where(F.col("ts").isNotNull())
    d = F.to_date("ts")
    parts = ev.select(F.year(d).alias("Year"), F.quarter(d).alias("QuarterNo"),
                      F.month(d).alias("MonthNo"), F.dayofmonth(d).alias("Day"))
    rolled = parts.rollup("Year", "QuarterNo", "MonthNo", "Day").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).cast("bigint").alias("event_count"))
    level = (F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "month")
             .when(F.col("gid") == 3, "quarter").when(F.col("gid") == 7, "year"))
    return rolled.where(F.col("gid") != 15).select(
        level.alias("level"), "Year", "QuarterNo", "MonthNo", "Day", "event_count")


def approx_daily_unique_users(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++, mergeable partial sketches).

    No de-duplication is needed: a repeated row never changes a sketch.
    """
    ev = events.select(F.to_date(utc_timestamp("CreationTime")).alias("event_date"), "UserId") \
        .where(F.col("UserId").isNotNull() & F.col("event_date").isNotNull())
    return ev.groupBy("event_date").agg(
        F.approx_count_distinct("UserId", relative_sd).cast("double").alias("user_estimate"))


# ---------------------------------------------------------------- selections

def activity_since(events: DataFrame, last_run, as_of) -> DataFrame:
    """Events due for an incremental run: from midnight of ``last_run``'s day
    through ``as_of``, each assigned to its UTC event day. Repeats are kept."""
    ts = utc_timestamp("CreationTime")
    lo = F.date_trunc("DAY", as_timestamp(last_run))
    return events.select("Id", ts.alias("CreationTime"), "source_file") \
        .where((F.col("CreationTime") >= lo) & (F.col("CreationTime") <= as_timestamp(as_of))) \
        .select("Id", "CreationTime", F.to_date("CreationTime").alias("event_date"), "source_file")


SLICE_COLUMNS = ("Workload", "WorkspaceId", "Activity", "UserId", "IsSuccess", "ArtifactKind",
                 "CapacityId")


def activity_slice(events: DataFrame, start, end,
                   values: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Distinct events in [start, end] whose listed columns hold one of the listed values.

    Comparisons are exact; a null never matches a list; an absent list does not filter.
    """
    values = dict(values or {})
    unknown = set(values) - set(SLICE_COLUMNS)
    if unknown:
        raise ValueError(f"cannot slice on {sorted(unknown)}")
    ts = utc_timestamp("CreationTime")
    cond = ts.between(as_timestamp(start), as_timestamp(end))
    for col, allowed in values.items():
        cond = cond & F.col(col).isin(list(allowed))
    kept = events.where(cond).select("Id", "source_file", "CreationTime", *SLICE_COLUMNS)
    picked = latest_per_key(kept, ["Id"], ["source_file", *sorted(["CreationTime", *SLICE_COLUMNS])])
    return picked.select("Id", ts.alias("CreationTime"), *SLICE_COLUMNS)


DETAIL_SELECTORS = ("UserId", "WorkspaceId", "Activity", "Operation", "ArtifactId",
                    "ArtifactKind", "RequestId")
DETAIL_COLUMNS = ("Id", "CreationTime", "UserId", "Activity", "Operation", "WorkSpaceName",
                  "ItemName", "ArtifactKind", "IsSuccess", "ClientIP", "DatasetName",
                  "CapacityName", "RefreshType", "RequestId")


def activity_detail(events: DataFrame, selector: str, value: str) -> DataFrame:
    """Distinct events whose ``selector`` column equals ``value``, newest first."""
    if selector not in DETAIL_SELECTORS:
        raise ValueError(f"unsupported selector {selector!r}")
    kept = events.where(F.col(selector) == F.lit(value)).select("source_file", *DETAIL_COLUMNS)
    rest = sorted(c for c in DETAIL_COLUMNS if c != "Id")
    picked = latest_per_key(kept, ["Id"], ["source_file", *rest]).select(
        *[utc_timestamp(c).alias(c) if c == "CreationTime" else F.col(c) for c in DETAIL_COLUMNS])
    return picked.orderBy(F.col("CreationTime").desc(), F.col("Id").asc())


# ---------------------------------------------------------------- shaping

def activity_conformed(events: DataFrame) -> DataFrame:
    """The 31 reported columns with fixed types, one row per input row."""
    typed = events.withColumns({
        "CreationTime": utc_timestamp("CreationTime"),
        "LastRefreshTime": utc_timestamp("LastRefreshTime"),
    })
    return conform(typed, ACTIVITY_SCHEMA)


FLAT_STRUCT_COLUMNS = ("Id", "ExportedArtifactInfo_ArtifactId", "ExportedArtifactInfo_ArtifactType",
                       "ExportedArtifactInfo_ExportType", "Schedules_Days",
                       "Schedules_RefreshFrequency", "Schedules_Time", "Schedules_TimeZone",
                       "SubscriptionSchedule_Type", "SubscriptionSchedule_Time",
                       "SubscriptionSchedule_WeekDays")


def activity_flat_structs(events: DataFrame) -> DataFrame:
    """Struct leaves as underscore-named columns, arrays kept; one row per input row."""
    return flatten_structs(events)


def activity_table_family(events: DataFrame) -> dict[str, DataFrame]:
    """Root table plus one child table per array of the audit events."""
    return flatten(events.drop("source_file"), explode_outer=True, explode_pos=True, name="root")


# ---------------------------------------------------------------- jobs over a feed root

def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "activity_events")


def run_user_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return user_activity_summary(_events(spark, root))


def run_activity_measures(spark: SparkSession, root: str) -> DataFrame:
    return activity_measures(_events(spark, root), ("Workload", "ArtifactKind"))


def run_activity_trend(spark: SparkSession, root: str) -> DataFrame:
    return activity_trend(_events(spark, root), "day")


def run_activity_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    return activity_breakdowns(_events(spark, root))


def run_operation_success_matrix(spark: SparkSession, root: str) -> DataFrame:
    return operation_success_matrix(_events(spark, root))


def run_artifact_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    return artifact_activity_rollup(_events(spark, root))


def run_risk_hotspots(spark: SparkSession, root: str) -> DataFrame:
    return risk_hotspots(_events(spark, root), 10)


def run_activity_calendar(spark: SparkSession, root: str) -> DataFrame:
    return activity_calendar(_events(spark, root))


def run_activity_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    return activity_by_calendar(_events(spark, root), "CreationTime")


def run_approx_daily_unique_users(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_unique_users(_events(spark, root))


def run_activity_since(spark: SparkSession, root: str) -> DataFrame:
    """The first incremental run's selection: as of the end of the newest event
    day, with the last run one look-back period earlier."""
    events = _events(spark, root)
    as_of = end_of_last_event_day(events)
    return activity_since(events, as_of - F.expr(f"INTERVAL {FIRST_RUN_LOOKBACK_DAYS} DAYS"), as_of)


def run_activity_slice(spark: SparkSession, root: str) -> DataFrame:
    """Successful report and model events of the reporting workload over the last 30 days."""
    events = _events(spark, root)
    as_of = end_of_last_event_day(events)
    return activity_slice(events, as_of - F.expr("INTERVAL 30 DAYS"), as_of,
                          {"Workload": ["PowerBI"], "IsSuccess": [True],
                           "ArtifactKind": ["Report", "Model"]})


def run_activity_detail(spark: SparkSession, root: str) -> DataFrame:
    """Detail rows of every dataset refresh event."""
    return activity_detail(_events(spark, root), "Activity", "RefreshDataset")


def run_activity_conformed(spark: SparkSession, root: str) -> DataFrame:
    return activity_conformed(_events(spark, root))


def run_activity_flat_structs(spark: SparkSession, root: str) -> DataFrame:
    return activity_flat_structs(_events(spark, root)).select(*FLAT_STRUCT_COLUMNS)
