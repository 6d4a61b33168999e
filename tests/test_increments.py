"""Increments and reruns of the event ingest keep every earlier row."""

from __future__ import annotations

from compare import spark_rows

from tenantlens.functions.derive import snapshot_date
from tenantlens.plans import catalog, curation, refresh
from tenantlens.sources.tables import FEED_SCHEMAS, read_feed


def days_of(feed) -> list:
    return [r[0] for r in feed.select(snapshot_date("source_file").alias("day")).distinct().orderBy("day").collect()]


def test_refresh_curation_of_one_date_keeps_the_others(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/dataset_refreshes.parquet")
    day = snapshot_date("source_file")
    middle = days_of(feed)[len(days_of(feed)) // 2]
    for part in (feed.where(day <= middle), feed.where(day > middle), feed.where(day == middle)):
        paths = refresh.write_refresh_curation(part, scratch)
    for name, expected in (("runs", refresh.refresh_runs(feed)), ("attempts", refresh.refresh_attempts(feed)), ("runs_attempts", refresh.runs_with_attempts(feed))):
        assert spark_rows(spark.read.parquet(paths[name])) == spark_rows(expected), name


def test_catalog_curation_of_one_date_keeps_the_others(spark, data_root, scratch):
    scans = spark.read.parquet(f"{data_root}/sf0.001/catalog_scans.parquet")
    days, day = days_of(scans), snapshot_date("source_file")
    for part in (scans, scans.where(day == days[-1])):
        paths = curation.curate_catalog(part, f"{scratch}/catalog")
    expected = catalog.curated_catalog(scans)
    for name in ("catalog_workspaces", "datasource_usages"):
        assert spark_rows(spark.read.parquet(paths[name]).select(*expected[name].columns)) == spark_rows(expected[name]), name


def test_histories_and_artifact_kinds_are_written(spark, data_root, scratch):
    scans = spark.read.parquet(f"{data_root}/sf0.001/catalog_scans.parquet")
    for tables in (catalog.schema_history(scans), catalog.catalog_artifact_split(scans)):
        for name, path in curation.write_tables(tables, scratch).items():
            assert spark.read.schema(tables[name].schema).parquet(path).count() == tables[name].count(), name


def test_feeds_that_did_not_land_are_empty_tables(spark, data_root, scratch):
    for name in FEED_SCHEMAS:
        landed = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        missing = read_feed(spark, scratch, name)
        assert missing.count() == 0 and {f.name: f.dataType.simpleString() for f in missing.schema} == {f.name: f.dataType.simpleString() for f in landed.schema}
    assert curation.run_directory_curation(spark, scratch).count() == 0
    assert {r.row_count for r in curation.run_gateway_curation(spark, scratch).collect()} == {0}
