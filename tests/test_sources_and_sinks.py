"""Readers and writers round-trip, with broken and missing input."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tenantlens.plans.refresh import read_csv, write_csv
from tenantlens.sources.sinks import (
    DuplicateKeyError,
    promote_tables,
    register_external_table,
    spread_by_partition,
    upsert,
    upsert_buckets,
    write_buckets,
    write_dated_json,
)

SCHEMA = T.StructType([T.StructField("Id", T.StringType()), T.StructField("RecordType", T.LongType()),
                       T.StructField("UserId", T.StringType())])


def _land(root, rel, records):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(records if isinstance(records, str) else json.dumps(records))


def test_dated_json_rerun_replaces_only_its_days(spark, scratch):
    out = os.path.join(scratch, "export")
    first = spark.createDataFrame([("a", "2025-06-01"), ("b", "2025-06-02")], "Id string, d string") \
        .withColumn("d", F.to_date("d"))
    write_dated_json(first, out, "d")
    second = spark.createDataFrame([("c", "2025-06-02")], "Id string, d string").withColumn("d", F.to_date("d"))
    write_dated_json(second, out, "d")
    write_dated_json(second.limit(0), out, "d")
    back = spark.read.json(out).select("Id", "yyyy", "mm", "dd").collect()
    assert sorted((r.Id, r.dd) for r in back) == [("a", 1), ("c", 2)]


def test_upsert_is_idempotent_and_rejects_conflicting_keys(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, v string")
    updates = spark.createDataFrame([("1", "new"), ("3", "ins"), ("3", "ins"), (None, "null key")],
                                    "id string, v string")
    once = upsert(target, updates, ["id"])
    twice = upsert(once, updates, ["id"])
    expected = [("1", "new"), ("2", "keep"), ("3", "ins")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected
    bad = spark.createDataFrame([("1", "x"), ("1", "y")], "id string, v string")
    with pytest.raises(DuplicateKeyError):
        upsert(target, bad, ["id"])


def test_promote_and_register_tables(spark, scratch):
    root = os.path.join(scratch, "curated")
    spark.range(3).write.parquet(os.path.join(root, "Workspaces"))
    spark.range(2).withColumn("d", F.lit("2025-01-01")).write.partitionBy("d").parquet(
        os.path.join(root, "usage.daily"))
    names = promote_tables(spark, root, "catalog")
    assert set(names) == {"catalog_workspaces", "catalog_usage_daily"}
    assert spark.table("catalog_usage_daily").count() == 2
    events = os.path.join(scratch, "events")
    spark.createDataFrame([("a", "2025-06-01")], "Id string, event_date string") \
        .write.partitionBy("event_date").parquet(events)
    name = register_external_table(spark, "Curated.Events", events, "Id string, event_date string",
                                   partition_by=["event_date"], comment="test table",
                                   properties={"team": "tests"})
    assert name == "curated_events" and spark.table(name).count() == 1
    spark.createDataFrame([("b", "2025-06-02")], "Id string, event_date string") \
        .write.mode("append").partitionBy("event_date").parquet(events)
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    assert spark.table(name).count() == 2


def test_spread_keeps_rows_and_splits_a_hot_day(spark):
    hot = [("2025-06-01", i) for i in range(2000)]
    cold = [("2025-06-02", 1), ("2025-06-02", 1), (None, 7)]
    df = spark.createDataFrame(hot + cold, "day string, n int")
    spread = spread_by_partition(df, ["day"], spread=16)
    assert Counter(spread.collect()) == Counter(df.collect())
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")  # tiny input would otherwise be merged into one task
    try:
        tasks = (spread.withColumn("task", F.spark_partition_id())
                 .where(F.col("day") == "2025-06-01").select("task").distinct().count())
    finally:
        spark.conf.set(key, before)
    assert tasks > 1
    again = spread_by_partition(df, ["day"], spread=16).withColumn("task", F.spark_partition_id())
    first = spread.withColumn("task", F.spark_partition_id())
    assert Counter(first.collect()) == Counter(again.collect())


def test_bucketed_upsert_leaves_other_files_alone(spark, scratch):
    path = f"{scratch}/users"
    write_buckets(spark.range(100).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("name")), path, ["id"], 16)
    files = lambda: {os.path.relpath(os.path.join(d, f), path) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}
    before = files()
    updates = spark.createDataFrame([("7", "new"), ("7", "new"), ("extra", "new"), (None, "nobody")], "id string, name string")
    for _ in range(2):
        upsert_buckets(updates, path, ["id"], 16)
        table = spark.read.parquet(path)
        assert table.count() == 101 and {r.id for r in table.where("name = 'new'").collect()} == {"7", "extra"}
        assert len(before - files()) <= 3


def test_folders_that_would_share_a_table_name_are_refused(spark, scratch):
    for folder in ("a.b", "a_b"):
        spark.range(1).write.parquet(f"{scratch}/{folder}")
    with pytest.raises(ValueError, match="catalog_a_b"):
        promote_tables(spark, scratch, "catalog")
    assert not spark.catalog.tableExists("catalog_a_b")


def test_csv_keeps_quotes_line_breaks_and_nested_values(spark, scratch):
    rows = [(1, 'a "b", c\nd', [("x", None)]), (2, " blank ", []), (3, "ends with \\", None)]
    write_csv(spark.createDataFrame(rows, "k int, t string, n array<struct<p:string,q:int>>"), f"{scratch}/csv")
    assert {tuple(r) for r in read_csv(spark, f"{scratch}/csv").collect()} == {
        ("1", rows[0][1], '[{"p":"x"}]'), ("2", rows[1][1], "[]"), ("3", rows[2][1], None)}
