"""Dated archive of the catalog: every listed thing as it was on each scan day.

A scan nests workspaces, their artifacts, the parts of these (a model's tables and
roles, a dashboard's tiles) and the parts' own parts. The archive has one flat table for
each of these levels, found from the schema, so a kind of artifact that later scans add
gets its tables without a change here. Every row carries a key for its day and the key
of what it belongs to, which makes two days of one thing easy to compare and keeps a
thing's parts together after it has left the catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.functions.derive import snapshot_date, snapshot_key
from tenantlens.operators.reshape import explode_child
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.session import scratch_dir
from tenantlens.sources.landed import read_curated
from tenantlens.sources.sinks import write_curated
from tenantlens.sources.tables import read_table

#: Fields that identify a listed thing, the first one with a value counting.
ID_FIELDS = ("id", "objectId")


def _lists_things(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType)


def archive_fields(scans: DataFrame) -> dict[str, list[str]]:
    """For each level of a scan, such as ``workspaces.datasets.tables``, the fields its table is made from.

    These are its own fields, without those that have a table themselves, and what the keys above it need.
    """
    found = {}

    def walk(path: str, dtype: T.ArrayType, above: list[str]) -> None:
        fields = dtype.elementType.fields
        found[path] = above + [f"{path}.{f.name}" for f in fields if not _lists_things(f.dataType)]
        keys = [f"{path}.{f.name}" for f in fields if f.name in (*ID_FIELDS, "name")]
        for f in fields:
            if _lists_things(f.dataType):
                walk(f"{path}.{f.name}", f.dataType, above + keys)

    walk("workspaces", scans.schema["workspaces"].dataType, ["source_file"])
    return found


def newest_places_by_day(scans: DataFrame) -> DataFrame:
    """(source_file, places): where each file holds a workspace's newest entry of the day."""
    ids = scans.select("source_file", F.posexplode("workspaces.id").alias("place", "WorkspaceId")) \
        .withColumn("SnapshotDate", snapshot_date("source_file"))
    newest = latest_per_key(ids, ["SnapshotDate", "WorkspaceId"], ["source_file", "place"])
    return newest.groupBy("source_file").agg(F.collect_set("place").alias("places"))


def _with_item_key(rows: DataFrame) -> DataFrame:
    """Adds ItemKey: ``<id>-yyyyMMdd``, or the parent's key and the name where things of a kind have no ids."""
    ids = [F.col(name) for name in ID_FIELDS if name in rows.columns]
    if ids:
        key = snapshot_key(F.coalesce(*ids), "SnapshotDate")
    elif "name" in rows.columns:
        key = F.concat("ParentKey", F.lit("-"), "name")
    else:
        key = F.lit(None).cast("string")
    return rows.select("SnapshotDate", "ParentKey", key.alias("ItemKey"), *(F.col(f"`{c}`") for c in rows.columns[2:]))


def archived_items(scans: DataFrame, places: DataFrame, path: str) -> DataFrame:
    """One row per day and thing listed at ``path``: SnapshotDate, ParentKey, ItemKey and its own fields.

    ``places`` says which entries count (see ``newest_places_by_day``). Nested fields are
    lifted by short name. Workspaces without an id, and days without a date, have no rows.
    """
    newest = F.filter("workspaces", lambda workspace, place: F.array_contains("places", place))
    rows = scans.join(places, "source_file").select(
        snapshot_date("source_file").alias("SnapshotDate"), F.lit(None).cast("string").alias("ItemKey"), newest.alias("workspaces"))
    for name in path.split("."):
        rows = _with_item_key(explode_child(rows, name, ["SnapshotDate", F.col("ItemKey").alias("ParentKey")]))
    return rows.select(*(F.col(f"`{f.name}`") for f in rows.schema.fields if not _lists_things(f.dataType)))


def archive_catalog(spark: SparkSession, root: str, folder: str) -> dict[str, DataFrame]:
    """Writes the archive's tables below ``folder``, by date, and returns them as written.

    Each table reads only its own fields of the scans. A run replaces the days that the
    scans under ``root`` bring and keeps all others, so it can be given one day at a time.
    """
    scans = read_table(spark, root, "catalog_scans")
    places_path = scratch_dir(spark, "archive-places")
    places = newest_places_by_day(read_table(spark, root, "catalog_scans", ["source_file", "workspaces.id"]))
    write_curated(places, places_path)
    places = read_curated(spark, places_path, schema=places.schema)
    written = {}
    for path, fields in archive_fields(scans).items():
        name = path.replace(".", "_")
        rows = archived_items(read_table(spark, root, "catalog_scans", fields), places, path)
        write_curated(rows, f"{folder}/{name}", "overwrite", partition_by=["SnapshotDate"])
        written[name] = read_curated(spark, f"{folder}/{name}", schema=rows.schema)
    return written


def run_catalog_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives all scans; returns how many things each table holds for each day."""
    tables = archive_catalog(spark, root, scratch_dir(spark, "catalog-archive"))
    return reduce(DataFrame.unionByName, (
        rows.groupBy(F.lit(name).alias("table_name"), "SnapshotDate").agg(F.count("*").alias("item_count")) for name, rows in tables.items()))
