"""Curation jobs that write table families and publish them.

Each job reads its feeds once (persisted for the duration of the job, so a
fan-out to many tables does not re-read the source; a lost executor simply
recomputes its blocks from the source files), writes one folder per table,
and reports ``(table_name, row_count)`` read back from what was written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans import catalog, directory, gateway
from tenantlens.session import scratch_dir
from tenantlens.sources.sinks import TABLE_COMPRESSION, promote_tables, upsert, with_earlier_snapshots, write_new_version
from tenantlens.sources.tables import read_feed, read_feed_files, read_table

PARTITIONED_BY_DATE = dict.fromkeys(
    ("datasource_usages", "datasource_details", "datasource_connectivity", "datasource_access",
     "tables_history", "columns_history", "measures_history"), "SnapshotDate")


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Writes each table to ``root/<name>``; date-keyed history tables are
    partitioned by their date so a rerun replaces only the dates it holds."""
    paths = {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        writer = df.write.mode("overwrite").option("compression", TABLE_COMPRESSION)
        if name in PARTITIONED_BY_DATE:
            writer = writer.partitionBy(PARTITIONED_BY_DATE[name]).option("partitionOverwriteMode", "dynamic")
        writer.parquet(path)
        paths[name] = path
    return paths


def row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of written tables, counted from the files."""
    # Counting needs no column, and a table without rows has no files to take a schema from.
    parts = [spark.read.schema("_none string").parquet(p).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_catalog(scans: DataFrame, root: str) -> dict[str, str]:
    """Writes the seventeen curated catalog tables from one read of the scans.

    Scans are kept by snapshot date beside ``root``, in ``<root>_scans``, and the
    tables are built from all of them. So a run may bring one date only: it
    replaces that date's scans, and workspaces that only other dates list stay.
    """
    scans = with_earlier_snapshots(scans, f"{root.rstrip('/')}_scans").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_tables(catalog.curated_catalog(scans, catalog.materialized_current(scans)), root)
    finally:
        scans.unpersist()


GATEWAY_FEEDS = ("gateways", "gateway_datasources", "gateway_checks", "gateway_users", "capacities")


def curate_gateways(feeds: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Writes the six gateway and capacity tables, each feed read once.

    Rows are kept by snapshot date beside ``root``, in ``<root>_feeds``, and the tables
    are built from all of them: a run for one date replaces that date and keeps the rest.
    """
    kept = {name: with_earlier_snapshots(feeds[name], f"{root.rstrip('/')}_feeds/{name}") for name in GATEWAY_FEEDS}
    return write_tables(gateway.gateway_tables(*(kept[name] for name in GATEWAY_FEEDS)), root)


def curate_landed_gateways(spark: SparkSession, landed: str, root: str) -> tuple[dict[str, str], DataFrame]:
    """Curates the gateway feeds that landed under ``landed``; returns the tables' paths and the rejected files.

    Rejected (feed, file), written to ``<root>_rejects``, are the files that gave no rows,
    as they could not be read under the declared fields or hold none.
    """
    rows, missing = {}, []
    try:
        for name in GATEWAY_FEEDS:
            found, files = read_feed_files(spark, landed, name)
            rows[name] = found.persist(StorageLevel.MEMORY_AND_DISK)
            missing.append(files.join(rows[name].select("file").distinct(), "file", "left_anti").select("feed", "file"))
        reduce(DataFrame.unionByName, missing).write.mode("overwrite").parquet(f"{root.rstrip('/')}_rejects")
        paths = curate_gateways({name: found.drop("file") for name, found in rows.items()}, root)
    finally:
        for found in rows.values():
            found.unpersist()
    return paths, spark.read.schema("feed string, file string").parquet(f"{root.rstrip('/')}_rejects")


def directory_tables(users: DataFrame, skus: DataFrame, groups: DataFrame,
                     members: DataFrame) -> dict[str, DataFrame]:
    return {
        "directory_users": directory.directory_users(users),
        "user_licenses": directory.user_licenses(users),
        "subscribed_sku_units": directory.subscribed_sku_units(skus),
        "group_inventory": directory.group_inventory(groups),
        "group_member_list": directory.group_member_list(members),
    }


def publish(spark: SparkSession, root: str, prefix: str = "catalog") -> DataFrame:
    """Publishes every table folder under ``root`` and counts each published table."""
    names = promote_tables(spark, root, prefix)
    parts = [spark.table(f"`{n}`").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs over a feed root

def run_catalog_curation(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "catalog")
    paths = curate_catalog(read_table(spark, root, "catalog_scans"), out)
    promote_tables(spark, out, "catalog")
    return row_counts(spark, paths)


def run_table_promotion(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "catalog-publish")
    curate_catalog(read_table(spark, root, "catalog_scans"), out)
    return publish(spark, out, "catalog")


def run_gateway_curation(spark: SparkSession, root: str) -> DataFrame:
    paths, _ = curate_landed_gateways(spark, root, scratch_dir(spark, "gateways"))
    return row_counts(spark, paths)


def run_directory_curation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the five directory tables and returns the users table read back."""
    out = scratch_dir(spark, "directory")
    tables = directory_tables(*(read_feed(spark, root, n) for n in
                                ("directory_users", "subscribed_skus", "directory_groups", "group_members")))
    paths = write_tables(tables, out)
    return spark.read.parquet(paths["directory_users"])


def run_directory_users_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges the newest export into the previous one, written as a new version."""
    previous, newest = directory.newest_and_previous(read_table(spark, root, "directory_users"))
    merged = upsert(previous, newest, ["UserObjectId"])
    base = scratch_dir(spark, "directory-users")
    path = write_new_version(merged, base, "1")
    return spark.read.parquet(path)


def run_schema_history(spark: SparkSession, root: str) -> DataFrame:
    """Writes the dated histories of model tables, columns and measures; returns that of tables."""
    tables = catalog.schema_history(read_table(spark, root, "catalog_scans"))
    paths = write_tables(tables, scratch_dir(spark, "schema-history"))
    history = tables["tables_history"]
    return spark.read.schema(history.schema).parquet(paths["tables_history"]).select(*history.columns)


def run_catalog_artifact_split(spark: SparkSession, root: str) -> DataFrame:
    """Writes one table per artifact kind and returns all artifacts read back, without their payload."""
    tables = catalog.catalog_artifact_split(read_table(spark, root, "catalog_scans"))
    paths = write_tables(tables, scratch_dir(spark, "artifacts"))
    return catalog.artifact_split_rows({kind: spark.read.schema(tables[kind].schema).parquet(path) for kind, path in paths.items()})
