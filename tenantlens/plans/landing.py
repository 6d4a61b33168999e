"""Landing-path bookkeeping: which files each feed landed, and their snapshot dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import landed_feed, snapshot_parts
from tenantlens.operators.text import chunk_documents
from tenantlens.sources.tables import read_table


def snapshot_dates(paths: DataFrame, path_col: str = "source_file") -> DataFrame:
    """File name, year, month, day and snapshot date of each distinct landed path."""
    parts = snapshot_parts(path_col)
    return paths.select(path_col).distinct().select(
        F.col(path_col).alias("source_file"), parts["file_name"].alias("file_name"),
        parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        parts["snapshot_date"].alias("snapshot_date"))


def landed_file_index(tables: list[DataFrame], suffix: str | None = None) -> DataFrame:
    """One row per landed file across feed tables: feed, name, date and row count.

    Each table is counted per file on the map side first; only (file, count)
    pairs are shuffled. Hidden files ('.' or '_' names) are left out.
    """
    counts = None
    for t in tables:
        c = t.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
        counts = c if counts is None else counts.unionByName(c)
    per_file = counts.groupBy("source_file").agg(F.sum("n").cast("bigint").alias("row_count"))
    parts = snapshot_parts("source_file")
    out = per_file.select("source_file", landed_feed("source_file").alias("feed"),
                          parts["file_name"].alias("file_name"),
                          parts["snapshot_date"].alias("SnapshotDate"), "row_count")
    out = out.where(~F.col("file_name").startswith(".") & ~F.col("file_name").startswith("_"))
    if suffix:
        out = out.where(F.col("file_name").endswith(suffix))
    return out


#: Feeds of the file index: those the service's activity, catalog, directory and gateway reports read.
INDEXED_FEEDS = (
    "activity_events", "catalog_scans", "directory_users", "subscribed_skus", "directory_groups", "group_members",
    "dataset_refreshes", "capacities", "gateways", "gateway_datasources", "gateway_checks", "gateway_users",
)


def run_landed_file_index(spark: SparkSession, root: str) -> DataFrame:
    return landed_file_index([read_table(spark, root, t).select("source_file") for t in INDEXED_FEEDS])


def run_snapshot_dates(spark: SparkSession, root: str) -> DataFrame:
    paths = None
    for t in ("activity_events", "catalog_scans", "dataset_refreshes"):
        p = read_table(spark, root, t).select("source_file")
        paths = p if paths is None else paths.unionByName(p)
    return snapshot_dates(paths)


def run_document_chunks(spark: SparkSession, root: str) -> DataFrame:
    return chunk_documents(read_table(spark, root, "documents"), size=1000, overlap=100)
