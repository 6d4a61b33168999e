"""Refresh history curation: runs, attempts, errors and data-quality reviews.

A run is landed in the daily snapshot of its start day and often again the
next day (where a running run may have finished), so a run id has several
rows. Reports either keep one row per run and snapshot date, or the run's
*current* row (newest snapshot date, then newest file), chosen with an
aggregate so no run's history is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import (
    clock_text,
    date_key,
    json_has_key,
    local_wall_clock,
    refresh_error,
    snapshot_date,
    utc_timestamp,
)
from tenantlens.operators.reshape import unpivot_fields, unpivot_positions
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.session import scratch_dir
from tenantlens.sources.sinks import with_earlier_snapshots
from tenantlens.sources.tables import read_table

# Region time zones the local-time report shows by default.
DEFAULT_ZONES = ("Europe/Berlin", "America/Los_Angeles")


def _refreshes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dataset_refreshes")


def with_snapshot(refreshes: DataFrame) -> DataFrame:
    return refreshes.withColumn("SnapshotDate", snapshot_date("source_file"))


RUN_FIELDS = ("requestId", "refreshType", "status", "startTime", "endTime", "serviceExceptionJson",
              "workspace_id", "workspace_name", "dataset_id", "dataset_name", "refreshAttempts")


def runs_per_snapshot(refreshes: DataFrame) -> DataFrame:
    """One row per (run id, snapshot date); exact repeats collapse.

    Where rows of one key differ, the latest file wins, then the greatest
    by the run fields in ``RUN_FIELDS`` order (null lowest).
    """
    rows = with_snapshot(refreshes)
    return latest_per_key(rows, ["id", "SnapshotDate"], ["source_file", *RUN_FIELDS], drop_null_keys=False)


def current_runs(refreshes: DataFrame) -> DataFrame:
    """Each run id's row of the newest snapshot date, then newest file, then greatest fields."""
    rows = with_snapshot(refreshes)
    return latest_per_key(rows, ["id"], ["SnapshotDate", "source_file", *RUN_FIELDS])


def refresh_runs(refreshes: DataFrame) -> DataFrame:
    runs = runs_per_snapshot(refreshes)
    start, end = utc_timestamp("startTime"), utc_timestamp("endTime")
    return runs.select(
        F.concat(F.col("id").cast("string"), F.lit("-"), date_key("SnapshotDate")).alias("RefreshKey"),
        "id", "requestId", "refreshType", "status", start.alias("StartTimeUtc"),
        end.alias("EndTimeUtc"), date_key(start).alias("StartDateKey"),
        clock_text(start).alias("StartClock"), "workspace_id", "dataset_id", "SnapshotDate")


def _attempt_columns() -> list:
    err = refresh_error(F.col("a.serviceExceptionJson"))
    return [F.col("a.attemptId").alias("attemptId"), F.col("a.type").alias("type"),
            utc_timestamp("a.startTime").alias("AttemptStart"),
            utc_timestamp("a.endTime").alias("AttemptEnd"),
            err["errorCode"].alias("errorCode"), err["errorDescription"].alias("errorDescription")]


def refresh_attempts(refreshes: DataFrame) -> DataFrame:
    """One row per attempt of each run's current row; errors parsed from their JSON."""
    runs = current_runs(refreshes)
    return runs.select("id", "requestId", F.explode("refreshAttempts").alias("a")) \
        .select("id", "requestId", *_attempt_columns())


def refresh_attempt_fields(refreshes: DataFrame) -> DataFrame:
    """Every field of every attempt of each run's current row, as text; positions count from 1."""
    attempts = unpivot_positions(current_runs(refreshes), ["id"], "refreshAttempts", "Position", "attempt").where("attempt is not null")
    return unpivot_fields(attempts.withColumn("Position", F.col("Position") + 1), ["id", "Position"], "attempt", "Field", "Value")


def refresh_retries(refreshes: DataFrame) -> DataFrame:
    """Attempts, failures and the time they took, by dataset and number of the attempt.

    A run lands in several snapshots, so what they say of one attempt is taken together:
    it failed if any of them has an error, and lasts from its least start to its greatest end.
    """
    attempts = unpivot_positions(refreshes, ["dataset_id", "id"], "refreshAttempts", "AttemptNumber", "a").where("a is not null")
    each = attempts.groupBy("dataset_id", "id", (F.col("AttemptNumber") + 1).alias("AttemptNumber")).agg(
        F.bool_or(F.col("a.serviceExceptionJson").isNotNull()).alias("failed"),
        F.min(utc_timestamp("a.startTime")).alias("start"), F.max(utc_timestamp("a.endTime")).alias("end"))
    micros = F.greatest(F.coalesce(F.unix_micros("end") - F.unix_micros("start"), F.lit(0)), F.lit(0))
    seconds = lambda part: (F.coalesce(F.sum(part), F.lit(0)) / 1e6)
    return each.withColumn("micros", micros).groupBy("dataset_id", "AttemptNumber").agg(
        F.count(F.lit(1)).alias("Attempts"), F.count_if("failed").alias("FailedAttempts"),
        seconds(F.col("micros")).alias("AttemptSeconds"), seconds(F.when(F.col("failed"), F.col("micros"))).alias("LostSeconds"))


def runs_with_attempts(refreshes: DataFrame) -> DataFrame:
    """Current runs joined to their attempts; a run without attempts keeps one row."""
    runs = current_runs(refreshes)
    return runs.select("id", "requestId", "dataset_id", "status",
                       F.explode_outer("refreshAttempts").alias("a")) \
        .select("id", "requestId", "dataset_id", "status", *_attempt_columns())


def repeatedly_refreshed(refreshes: DataFrame) -> DataFrame:
    return refreshes.groupBy("dataset_id").agg(
        F.count_distinct("requestId").cast("bigint").alias("request_count")) \
        .where(F.col("request_count") > 1)


def duplicate_refresh_rows(refreshes: DataFrame) -> DataFrame:
    """Every row whose run id occurs in two or more rows, with the number of rows.

    Rows are counted per id with partial aggregation, and only the repeated
    ids are joined back to their rows. A run id repeated across many landed
    files never has to fit in one task: the count side holds one row per id,
    and adaptive execution splits a heavy id's rows across tasks in the join.
    """
    rows = refreshes.where(F.col("id").isNotNull()).select("id", "source_file", "status")
    repeated = rows.groupBy("id").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences")) \
        .where(F.col("occurrences") > 1)
    return rows.join(repeated, "id").select("id", "source_file", "status", "occurrences")


def latest_refresh_preview(refreshes: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent runs by start time, then id; fields from the newest file."""
    rows = refreshes.select("id", "startTime", "source_file", "status", "dataset_name")
    picked = latest_per_key(rows, ["id", "startTime"], ["source_file", "status", "dataset_name"],
                            drop_null_keys=False)
    return picked.select("id", utc_timestamp("startTime").alias("StartTimeUtc"), "status", "dataset_name") \
        .where(F.col("StartTimeUtc").isNotNull()) \
        .orderBy(F.col("StartTimeUtc").desc(), F.col("id").desc()).limit(n)


def refresh_local_times(refreshes: DataFrame, zones: Sequence[str] = DEFAULT_ZONES) -> DataFrame:
    """Start and end of each run and snapshot in UTC and as local wall-clock time per zone.

    Zones are attached with a generator over a literal array, not a join.
    """
    runs = runs_per_snapshot(refreshes).select(
        "id", "SnapshotDate", utc_timestamp("startTime").alias("StartTimeUtc"),
        utc_timestamp("endTime").alias("EndTimeUtc"))
    with_zone = runs.withColumn("zone", F.explode(F.array(*[F.lit(z) for z in zones])))
    return with_zone.select(
        "id", "SnapshotDate", "zone", "StartTimeUtc", "EndTimeUtc",
        local_wall_clock("StartTimeUtc", F.col("zone")).alias("StartTimeLocal"),
        local_wall_clock("EndTimeUtc", F.col("zone")).alias("EndTimeLocal"))


def nested_key_search(refreshes: DataFrame, key: str = "culprit") -> DataFrame:
    """Runs whose error JSON holds an object member ``key`` at any depth."""
    hits = refreshes.where(json_has_key("serviceExceptionJson", key))
    return hits.groupBy("id", "source_file").agg(F.max("dataset_id").alias("dataset_id"))


# ---------------------------------------------------------------- written outputs

def write_refresh_curation(refreshes: DataFrame, out: str) -> dict[str, str]:
    """Writes runs, attempts and the run-attempt join under ``out``.

    The landed runs are kept by snapshot date in ``out/snapshots``, and all tables
    are built from them. A run for one date replaces that date and keeps the others.
    """
    out = out.rstrip("/")
    history = with_earlier_snapshots(refreshes, f"{out}/snapshots")
    tables = {"runs": refresh_runs(history), "attempts": refresh_attempts(history), "runs_attempts": runs_with_attempts(history)}
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return {name: f"{out}/{name}" for name in tables}


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_COLUMNS = ("id", "requestId", "status", "startTime", "serviceExceptionJson", "dataset_id",
               "refreshAttempts", "source_file")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; nested columns as JSON text; quoting that survives commas,
    quotes and line breaks (quotes doubled, as RFC 4180 has it)."""
    nested = {f.name: F.to_json(f.name) for f in df.schema.fields
              if f.dataType.typeName() in ("array", "struct", "map")}
    df.withColumns(nested).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """CSV scan with the same quoting as ``write_csv``; all columns as text."""
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path)


# ---------------------------------------------------------------- jobs over a feed root

def run_refresh_runs(spark, root):
    return refresh_runs(_refreshes(spark, root))


def run_refresh_attempt_fields(spark: SparkSession, root: str) -> DataFrame:
    return refresh_attempt_fields(_refreshes(spark, root))


def run_refresh_retries(spark: SparkSession, root: str) -> DataFrame:
    return refresh_retries(_refreshes(spark, root))


def run_refresh_attempts(spark, root):
    return refresh_attempts(_refreshes(spark, root))


def run_refresh_curation(spark, root):
    out = scratch_dir(spark, "refresh-curation")
    paths = write_refresh_curation(_refreshes(spark, root), out)
    return spark.read.parquet(paths["runs_attempts"])


def run_repeatedly_refreshed(spark, root):
    return repeatedly_refreshed(_refreshes(spark, root))


def run_duplicate_refresh_rows(spark, root):
    return duplicate_refresh_rows(_refreshes(spark, root))


def run_latest_refresh_preview(spark, root):
    return latest_refresh_preview(_refreshes(spark, root), 20)


def run_refresh_local_times(spark, root):
    return refresh_local_times(_refreshes(spark, root), DEFAULT_ZONES)


def run_nested_key_search(spark, root):
    return nested_key_search(_refreshes(spark, root), "culprit")


def run_csv_export(spark, root):
    out = scratch_dir(spark, "refresh-csv")
    write_csv(_refreshes(spark, root), out)
    return read_csv(spark, out).select(*CSV_COLUMNS)
