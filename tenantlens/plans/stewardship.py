"""Reports for those who look after the estate: what depends on what, who owns it, when it broke."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.derive import refresh_error, utc_timestamp
from tenantlens.operators.graph import reachable_pairs
from tenantlens.operators.snapshots import newest_directory_rows
from tenantlens.plans import catalog
from tenantlens.plans.refresh import current_runs
from tenantlens.sources.tables import read_table


def _links(current: DataFrame) -> DataFrame:
    """(src, dst, kind): ``dst``, an artifact of ``kind``, uses ``src``."""
    def of(field: str, dst: Column, *used: tuple[str, str]) -> list[DataFrame]:
        """Links of one artifact array: each used id is in a field or in a field of an inner array."""
        kind = {"datasets": "dataset", "dataflows": "dataflow", "reports": "report", "dashboards": "dashboard", "Notebook": "notebook"}[field]
        items = current.select(F.explode(F.col("ws")[field]).alias("a"))
        return [items.select((F.explode(F.col("a")[array][name]) if array else F.col("a")[name]).alias("src"),
                             dst.alias("dst"), F.lit(kind).alias("kind")) for array, name in used]

    own_id = F.col("a.id")
    parts = [*of("datasets", own_id, ("datasourceUsages", "datasourceInstanceId"), ("upstreamDatasets", "targetDatasetId")),
             *of("dataflows", F.coalesce("a.objectId", "a.id"), ("datasourceUsages", "datasourceInstanceId")),
             *of("reports", own_id, ("", "datasetId")),
             *of("dashboards", own_id, ("tiles", "reportId"), ("tiles", "datasetId")),
             *of("Notebook", own_id, ("relations", "dependentOnArtifactId"))]
    links = parts[0]
    for part in parts[1:]:
        links = links.unionByName(part)
    return links.where("src <> '' and dst <> ''").distinct()


def downstream_impact(current: DataFrame) -> DataFrame:
    """Everything built on a data source, model or report, at any distance.

    One row per used id and dependent artifact, with the fewest links between
    them. Cycles end, and nothing depends on itself.
    """
    links = _links(current).checkpoint()
    kinds = links.select(F.col("dst").alias("DependentId"), F.col("kind").alias("DependentKind")).distinct()
    reached = reachable_pairs(links.select("src", "dst", F.lit(True).alias("dst_is_group"))).where("root <> node")
    return reached.select(F.col("root").alias("SourceId"), F.col("node").alias("DependentId"), F.col("depth").cast("int").alias("Depth")) \
        .join(kinds, "DependentId").select("SourceId", "DependentId", "DependentKind", "Depth")


def ownership_review(datasets: DataFrame, dataflows: DataFrame, datamarts: DataFrame, users: DataFrame) -> DataFrame:
    """Current models, dataflows and datamarts without an owner who is still enabled.

    Takes the curated tables of the three kinds. Directory users of one name are
    brought together first, so they never repeat an artifact.
    """
    def shaped(df: DataFrame, kind: str, artifact: str) -> DataFrame:
        return df.select(F.lit(kind).alias("ArtifactKind"), "WorkspaceId", F.col(f"{artifact}Id").alias("ArtifactId"),
                         F.col(f"{artifact}Name").alias("ArtifactName"), F.col("ConfiguredBy").alias("Owner"))

    artifacts = shaped(datasets, "dataset", "Dataset").unionByName(shaped(dataflows, "dataflow", "Dataflow")) \
        .unionByName(shaped(datamarts, "datamart", "Datamart"))
    accounts = newest_directory_rows(users).groupBy(F.col("userPrincipalName").alias("Owner")).agg(
        F.max(F.coalesce("accountEnabled", F.lit(False))).alias("_enabled"))
    problem = F.when(F.coalesce("Owner", F.lit("")) == "", "No owner") \
        .when(F.col("_enabled").isNull(), "Not in directory").when(~F.col("_enabled"), "Disabled")
    return artifacts.join(accounts, "Owner", "left").withColumn("OwnerProblem", problem).where("OwnerProblem is not null") \
        .select("ArtifactKind", "WorkspaceId", "ArtifactId", "ArtifactName", "Owner", "OwnerProblem")


def refresh_incidents(refreshes: DataFrame, reports: DataFrame) -> DataFrame:
    """Each unbroken series of failed refreshes of a dataset, from first failure to recovery.

    Runs that neither completed nor failed are passed over. Runs are put in order
    per dataset; the service bounds how often one dataset can refresh in a day.
    """
    runs = current_runs(refreshes).where(F.col("status").isin("Completed", "Failed")).select(
        "dataset_id", "id", "status", utc_timestamp("startTime").alias("start"), utc_timestamp("endTime").alias("end"),
        "serviceExceptionJson").where("start is not null")
    completed = F.when(F.col("status") == "Completed", F.struct("start", "id", "end"))
    newest_first = Window.partitionBy("dataset_id").orderBy(F.desc("start"), F.desc("id")).rowsBetween(Window.unboundedPreceding, 0)
    failed = runs.withColumn("recovery", F.last(completed, ignorenulls=True).over(newest_first)).where(F.col("status") == "Failed")
    order = F.struct("start", "id")
    series = failed.groupBy("dataset_id", "recovery").agg(
        F.min_by("id", order).alias("FirstRunId"), F.min("start").alias("FirstFailure"), F.max("start").alias("LastFailure"),
        F.count(F.lit(1)).cast("bigint").alias("FailedRuns"), F.min_by("serviceExceptionJson", order).alias("_error"))
    stale = reports.groupBy(F.col("DatasetId").alias("dataset_id")).agg(F.count_distinct("ReportId").alias("_reports"))
    return series.join(stale, "dataset_id", "left").select(
        "dataset_id", "FirstRunId", "FirstFailure", "LastFailure", "FailedRuns", F.col("recovery").isNull().alias("IsOpen"),
        F.col("recovery.end").alias("RecoveredAt"), refresh_error("_error")["errorCode"].alias("ErrorCode"),
        F.coalesce("_reports", F.lit(0)).cast("bigint").alias("ReportCount"))


# ---------------------------------------------------------------- jobs over a feed root

def _current(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    return catalog.current_entries(read_table(spark, root, "catalog_scans"), ["name", "type", *fields])


def run_downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    return downstream_impact(_current(spark, root, "datasets", "dataflows", "reports", "dashboards", "Notebook"))


def run_ownership_review(spark: SparkSession, root: str) -> DataFrame:
    return ownership_review(
        catalog.catalog_datasets(catalog.current_datasets(_current(spark, root, "datasets"))),
        catalog.catalog_dataflows(_current(spark, root, "dataflows")), catalog.catalog_datamarts(_current(spark, root, "datamarts")),
        read_table(spark, root, "directory_users"))


def run_refresh_incidents(spark: SparkSession, root: str) -> DataFrame:
    return refresh_incidents(read_table(spark, root, "dataset_refreshes"), catalog.catalog_reports(_current(spark, root, "reports")))
