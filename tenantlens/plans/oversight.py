"""Who keeps using the service, who exports labelled content, and what changes in the estate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.derive import snapshot_date, utc_timestamp
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.sources.tables import read_table

EXPORTS = ("ExportReport", "ExportArtifact", "AnalyzeInExcel")


def adoption_cohorts(events: DataFrame) -> DataFrame:
    """Users by the month of their first event, and how many of them are active in each later month.

    A user's events shrink to a set of months before the shuffle. Every cohort has a
    row for each month up to the last one with an event, also for months without users.
    """
    month = F.trunc(utc_timestamp("CreationTime"), "MONTH")
    users = events.where("UserId <> ''").select(F.lower("UserId").alias("user"), month.alias("month")).where("month is not null") \
        .groupBy("user").agg(F.collect_set("month").alias("months"))
    active = users.select(F.array_min("months").alias("CohortMonth"), F.explode("months").alias("month")) \
        .groupBy("CohortMonth", "month").agg(F.count(F.lit(1)).alias("n"))
    # One row per cohort from here on. In its first month, all of a cohort's users are active.
    cohorts = active.groupBy("CohortMonth").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("active"))
    last = F.max(F.array_max(F.map_keys("active"))).over(Window.partitionBy())
    months = cohorts.withColumn("last", last).select(
        "CohortMonth", F.explode(F.expr("sequence(CohortMonth, last, interval 1 month)")).alias("ActivityMonth"), "active")
    size, returned = F.col("active")[F.col("CohortMonth")], F.coalesce(F.try_element_at("active", F.col("ActivityMonth")), F.lit(0).cast("bigint"))
    return months.select("CohortMonth", "ActivityMonth", size.alias("CohortUsers"), returned.alias("ActiveUsers"), (returned / size).alias("ReturnRate"))


def labelled_exports(events: DataFrame, scans: DataFrame) -> DataFrame:
    """Successful exports of reports and models that had a sensitivity label in the scan before them, or else in the first one after.

    Each artifact has one short history, a list of scan dates with their labels, which
    its exports are joined to.
    """
    ws = F.explode("workspaces").alias("ws")
    entries = scans.select(snapshot_date("source_file").alias("date"), ws).where("date is not null")
    listed = lambda kind: F.transform(F.col("ws")[kind], lambda a: F.struct(a["id"].alias("ArtifactId"), a["sensitivityLabel"]["labelId"].alias("label")))
    listings = entries.select("date", F.explode(F.array(listed("reports"), listed("datasets"))).alias("listed")).select("date", F.inline("listed")).where("ArtifactId <> ''")
    history = listings.groupBy("ArtifactId", "date").agg(F.collect_set("label").alias("labels")) \
        .groupBy("ArtifactId").agg(F.sort_array(F.collect_list(F.struct("date", "labels"))).alias("history"))
    exports = events.where(F.col("IsSuccess") & F.col("Operation").isin(*EXPORTS)).select(
        "Id", utc_timestamp("CreationTime").alias("EventTime"), "UserId", "ClientIP", "Operation", "ArtifactId").where("EventTime is not null").distinct()
    earlier = F.filter("history", lambda scan: scan["date"] <= F.to_date("EventTime"))
    scan = F.when(F.size(earlier) > 0, F.try_element_at(earlier, F.lit(-1))).otherwise(F.col("history")[0])
    return exports.join(history, "ArtifactId").withColumn("scan", scan).select(
        "Id", "EventTime", "UserId", "ClientIP", "Operation", "ArtifactId", F.explode("scan.labels").alias("SensitivityLabelId"), F.col("scan.date").alias("LabelDate"))


def _objects(entries: DataFrame) -> DataFrame:
    """Every named object of the entries: its key, its value and its place in array order."""
    none = F.lit(None).cast("string")

    def shaped(rows: DataFrame, kind: str, artifact: Column, table: Column, name: Column, value: Column, *places: str) -> DataFrame:
        named = {"report": artifact, "dataset": artifact, "table": table}.get(kind, name)
        return rows.where(named != "").select("WorkspaceId", "date", "next", "previous", F.lit(kind).alias("ObjectKind"), artifact.alias("ArtifactId"), table.alias("TableName"),
                                              name.alias("ObjectName"), F.array(*places).alias("place"), value.alias("value"))

    keep = ["WorkspaceId", "date", "next", "previous"]
    reports = entries.select(*keep, F.posexplode("ws.reports").alias("p", "a"))
    models = entries.select(*keep, F.posexplode("ws.datasets").alias("p", "a"))
    tables = models.where("a.id <> ''").select(*keep, "p", F.col("a.id").alias("id"), F.posexplode("a.tables").alias("q", "t"))
    inner = tables.where("t.name <> ''")
    columns = inner.select(*keep, "p", "q", "id", "t.name", F.posexplode("t.columns").alias("r", "o"))
    measures = inner.select(*keep, "p", "q", "id", "t.name", F.posexplode("t.measures").alias("r", "o"))
    a, t, o = F.col("a"), F.col("t"), F.col("o")
    return shaped(reports, "report", a["id"], none, none, a["name"], "p") \
        .unionByName(shaped(models, "dataset", a["id"], none, none, a["name"], "p")) \
        .unionByName(shaped(tables, "table", F.col("id"), t["name"], none, t["storageMode"], "p", "q")) \
        .unionByName(shaped(columns, "column", F.col("id"), F.col("name"), o["name"], o["dataType"], "p", "q", "r")) \
        .unionByName(shaped(measures, "measure", F.col("id"), F.col("name"), o["name"], o["expression"], "p", "q", "r"))


def catalog_changes(scans: DataFrame) -> DataFrame:
    """Reports, models, tables, columns and measures added, removed or changed between successive scans of a workspace.

    Every object counts twice: as what is there on its scan's date and as what was there
    before the workspace's next one. One aggregate by object brings both together.
    A file may be given once only.
    """
    ids = scans.select("source_file", F.posexplode("workspaces.id").alias("pos", "WorkspaceId")).withColumn("date", snapshot_date("source_file"))
    newest = latest_per_key(ids.where("date is not null"), ["WorkspaceId", "date"], ["source_file", "pos"])
    by_date = Window.partitionBy("WorkspaceId").orderBy("date")
    versions = newest.select("source_file", "date", F.struct("pos", F.lag("date").over(by_date).alias("previous"), F.lead("date").over(by_date).alias("next")).alias("v")) \
        .where("v.previous is not null or v.next is not null").groupBy("source_file", "date").agg(F.collect_list("v").alias("versions"))
    entries = scans.select("source_file", "workspaces").join(versions, "source_file") \
        .select("date", "workspaces", F.inline("versions")).withColumn("ws", F.col("workspaces")[F.col("pos")]) \
        .select(F.col("ws.id").alias("WorkspaceId"), "date", "previous", "next", "ws")
    key = ["WorkspaceId", "SnapshotDate", "PreviousDate", "ObjectKind", "ArtifactId", "TableName", "ObjectName"]
    found, absent = F.struct("place", "value"), F.lit(None).cast("struct<place:array<int>,value:string>")

    def side(date: str, previous: str, before: Column, after: Column) -> Column:
        return F.struct(F.col(date).alias("SnapshotDate"), F.col(previous).alias("PreviousDate"), before.alias("before"), after.alias("after"))

    sides = _objects(entries).select("*", F.inline(F.array(side("date", "previous", absent, found), side("next", "date", found, absent)))) \
        .where("SnapshotDate is not null and PreviousDate is not null")
    both = sides.groupBy(*key).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").when(~F.col("before.value").eqNullSafe(F.col("after.value")), "changed")
    return both.withColumn("Change", change).where("Change is not null").select(
        *key, "Change", F.col("before.value").alias("ValueBefore"), F.col("after.value").alias("ValueAfter"))


# ---------------------------------------------------------------- jobs over a feed root

def run_adoption_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return adoption_cohorts(read_table(spark, root, "activity_events"))


def run_labelled_exports(spark: SparkSession, root: str) -> DataFrame:
    return labelled_exports(read_table(spark, root, "activity_events"), read_table(spark, root, "catalog_scans"))


def run_catalog_changes(spark: SparkSession, root: str) -> DataFrame:
    return catalog_changes(read_table(spark, root, "catalog_scans"))
