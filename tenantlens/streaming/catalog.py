"""Current catalog state folded from a stream of scan files.

A baseline full scan is followed by partial scans of changed workspaces. The
stream keeps one entry per workspace id in Spark's keyed state: the one with the
greatest (snapshot date, file, position), so an older or replayed file never
displaces a newer entry, and a workspace that a partial scan does not list keeps
its own. A micro-batch touches only the workspaces that its files list. Their
entries are written as ``state/batch=<id>``; a batch that runs again after a crash
replaces its own folder and nothing else.

The state holds whole entries. For a large estate let the session keep it on the
executors' disks (``spark.sql.streaming.stateStore.providerClass`` for RocksDB).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenantlens.functions.derive import array_count
from tenantlens.plans.catalog import ENTRY_ORDER, scan_entries


def latest_state(spark: SparkSession, state: str) -> DataFrame:
    """Each workspace's entry as the newest batch that touched it has left it."""
    changes = spark.read.parquet(state)
    newest = changes.groupBy("WorkspaceId").agg(F.max("batch").alias("batch"))
    return changes.join(newest, ["WorkspaceId", "batch"], "left_semi").drop("batch")


def current_catalog_stream(spark: SparkSession, source: str, scan_schema: T.StructType, state: str,
                           checkpoint: str, fmt: str = "json", max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Starts the stream folding scan files into per-workspace current state."""
    reader = spark.readStream.schema(scan_schema).format(fmt).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    entries = scan_entries(reader.load(source)).where("ws.id is not null")
    newest = F.max_by(F.struct(*ENTRY_ORDER, "IsFullScan", "ws"), F.struct(*ENTRY_ORDER)).alias("entry")
    current = entries.groupBy(F.col("ws.id").alias("WorkspaceId")).agg(newest).select("WorkspaceId", "entry.*")
    writer = current.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: df.write.mode("overwrite").parquet(f"{state.rstrip('/')}/batch={bid}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 minutes")
    return writer.start()


def current_workspaces(state: DataFrame) -> DataFrame:
    """Report view of the state: one row per workspace with its current entry."""
    return state.select(
        "WorkspaceId", "source_file", "SnapshotDate", F.col("ws.name").alias("WorkspaceName"),
        F.col("ws.state").alias("State"), array_count("ws.datasets").alias("DatasetCount"),
        array_count("ws.reports").alias("ReportCount"))
