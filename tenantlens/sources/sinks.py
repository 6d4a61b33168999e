"""Writing curated outputs: dated JSON, table families, published and external tables.

Every writer goes through Spark's file commit protocol, so a failed task or
a lost executor leaves no partial output behind; reruns replace exactly the
partitions they hold (dynamic partition overwrite).
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.functions.derive import snapshot_date
from tenantlens.session import scratch_dir

# Hash buckets each output partition value (a day) is spread over before a
# partitioned write, so that one large day is written by many tasks.
PARTITION_SPREAD = 256

# Codec of written tables. Ids are random hexadecimal text, which zstd halves and
# Spark's default, snappy, leaves as long as it is.
TABLE_COMPRESSION = "zstd"


def spread_by_partition(df: DataFrame, partition_cols: Sequence[str],
                        spread: int = PARTITION_SPREAD) -> DataFrame:
    """Shuffles rows so each value of ``partition_cols`` lands in at most
    ``spread`` tasks, chosen by a hash of the row's content.

    Repartitioning by the partition columns alone sends a whole day to one
    task; a hash bucket of the row spreads it while keeping the number of
    files per folder bounded by ``spread``. The bucket is a pure function of
    the row, so a retried task rebuilds exactly the same rows.
    """
    hashable = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    bucket = F.pmod(F.xxhash64(*hashable), F.lit(spread))
    return df.repartition(*[F.col(c) for c in partition_cols], bucket)


def write_dated_json(df: DataFrame, path: str, date_col: str,
                     max_records_per_file: int = 50_000, distinct_on: Sequence[str] = ()) -> None:
    """JSON Lines, compressed by gzip, under ``yyyy=/mm=/dd=`` folders of ``date_col``.

    A rerun replaces only the days present in ``df``; empty input writes no
    day folder. Files are paged by ``max_records_per_file``. Of rows of one day
    that agree in the columns ``distinct_on`` one is written.
    """
    d = F.col(date_col)
    dated = df.withColumns({"yyyy": F.date_format(d, "yyyy"), "mm": F.date_format(d, "MM"),
                            "dd": F.date_format(d, "dd")})
    days = ["yyyy", "mm", "dd"]
    if distinct_on:
        # Copies share a bucket, so the shuffle that spreads the days also brings them together.
        bucket = F.pmod(F.xxhash64(*distinct_on), F.lit(PARTITION_SPREAD))
        spread = dated.withColumn("_bucket", bucket).repartition(*days, "_bucket")
        spread = spread.dropDuplicates([*days, "_bucket", *distinct_on]).drop("_bucket")
    else:
        spread = spread_by_partition(dated, days)
    (spread.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy("yyyy", "mm", "dd").json(path))


def write_curated(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet",
                  partition_by: Sequence[str] = ()) -> None:
    """Append or overwrite a curated table; overwrite replaces the schema too."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def write_table_family(tables: Mapping[str, DataFrame], folder: str, group: str,
                       fmt: str = "parquet") -> dict[str, str]:
    """Saves each table under ``folder/group/name``; names that collide raise."""
    lowered = [n.lower() for n in tables]
    clashes = sorted({n for n in lowered if lowered.count(n) > 1})
    if clashes:
        raise ValueError(f"two tables would share a folder: {clashes}")
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder.rstrip('/')}/{group}/{name}"
        writer = df.write.mode("overwrite").format(fmt)
        if fmt == "parquet":
            writer = writer.option("compression", TABLE_COMPRESSION)
        writer.save(paths[name])
    return paths


def table_name_for(parts: Sequence[str], prefix: str = "catalog") -> str:
    """``<prefix>_<a>[_<b>[_<c>]]``, lower-cased, '.' replaced by '_'."""
    return "_".join([prefix, *parts]).lower().replace(".", "_")


def data_folders(spark: SparkSession, root: str, max_depth: int = 3) -> list[str]:
    """Relative folders (up to ``max_depth`` deep) directly holding data files.

    Lists files with Spark's binary-file source without reading content;
    only the distinct folder names reach the driver.
    """
    marker = root.rstrip("/").split("://")[-1]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path")
    rel = F.regexp_extract("path", "\\Q" + marker + "\\E/(.*)/[^/]*$", 1)
    # a table's data may sit in key=value partition folders below the table folder
    table_folder = F.regexp_replace(rel, r"(/[^/=]+=[^/]*)+$", "")
    folders = files.select(table_folder.alias("folder")).where(
        (F.col("folder") != "") & ~F.col("folder").contains("=")).distinct()
    depth_ok = F.size(F.split("folder", "/")) <= max_depth
    return sorted(r.folder for r in folders.where(depth_ok).collect())


def promote_tables(spark: SparkSession, root: str, prefix: str = "catalog",
                   fmt: str = "parquet") -> dict[str, str]:
    """Publishes every data folder up to three deep as a named catalog table.

    Tables are external (the files stay where they are); partitioned folders
    get their partitions discovered. A rerun drops and re-creates each name,
    which never touches the files. Raises ``ValueError``, before any table is
    published, when two folders would get one name.
    """
    folders: dict[str, str] = {}
    for folder in data_folders(spark, root):
        name = table_name_for(folder.split("/"), prefix)
        if name in folders:
            raise ValueError(f"folders {folders[name]!r} and {folder!r} would both become table {name!r}")
        folders[name] = folder
    published = {}
    for name, folder in folders.items():
        location = f"{root.rstrip('/')}/{folder}"
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=location, source=fmt)
        if any(c.isPartition for c in spark.catalog.listColumns(name)):
            spark.catalog.recoverPartitions(name)
        published[name] = location
    return published


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def external_table_name(name: str) -> str:
    """Catalog-safe table name: lower-cased, '.' replaced by '_'."""
    return re.sub(r"\.", "_", name.lower())


def register_external_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                            fmt: str = "parquet", partition_by: Sequence[str] = (),
                            comment: str | None = None,
                            properties: Mapping[str, str] | None = None) -> str:
    """Exposes files in place as a (partitioned) table and discovers its partitions.

    Partition folders added later appear after ``spark.catalog.recoverPartitions``.
    Returns the registered name.
    """
    table = external_table_name(name)
    spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    ddl = [f"CREATE TABLE `{table}` ({schema_ddl}) USING {fmt}"]
    if partition_by:
        ddl.append("PARTITIONED BY (" + ", ".join(f"`{c}`" for c in partition_by) + ")")
    ddl.append(f"LOCATION {_sql_literal(path)}")
    if comment:
        ddl.append(f"COMMENT {_sql_literal(comment)}")
    if properties:
        ddl.append("TBLPROPERTIES (" + ", ".join(f"{_sql_literal(k)} = {_sql_literal(v)}"
                                                 for k, v in properties.items()) + ")")
    spark.sql(" ".join(ddl))
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return table


# Most connections the writers of one JDBC append hold open at once; Spark
# coalesces a wider DataFrame down to this many writing tasks, so a large
# cluster does not flood the database with connections.
JDBC_WRITE_CONNECTIONS = 8
# Rows per INSERT batch of one writing task.
JDBC_BATCH_ROWS = 10_000


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
               mode: str = "append", connections: int = JDBC_WRITE_CONNECTIONS,
               batch_rows: int = JDBC_BATCH_ROWS) -> None:
    """Appends rows to a relational table over JDBC; the table is created when absent.

    Each writing task inserts its rows in one transaction, so a failed task
    leaves none of its rows behind and its retry inserts them once. Append
    mode never truncates or drops the target.
    """
    (df.write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table)
     .option("numPartitions", connections).option("batchsize", batch_rows)
     .options(**dict(properties or {}))
     .save())


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Reads a relational table over JDBC."""
    return (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**dict(properties or {})).load())


class DuplicateKeyError(ValueError):
    """Updates for an upsert hold a key twice with different values."""


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str],
           check_duplicates: bool = True) -> DataFrame:
    """Matched rows take all new values; unmatched updates are inserted.

    Rows with a null key in ``updates`` are rejected (left out). Exact copies
    in ``updates`` collapse; with ``check_duplicates``, two different update
    rows for one key raise ``DuplicateKeyError`` (one small aggregate job).
    Applying the same updates twice gives the same result.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    clean = updates.where(not_null).distinct()
    if check_duplicates:
        repeated = clean.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if repeated:
            raise DuplicateKeyError(f"update key occurs with different values: {repeated[0]}")
    kept = target.join(clean.select(*keys), keys, "left_anti")
    return kept.unionByName(clean.select(*target.columns))


def _in_buckets(df: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))


def write_buckets(df: DataFrame, path: str, keys: Sequence[str], buckets: int = PARTITION_SPREAD) -> None:
    """Writes a new table for ``upsert_buckets``: rows lie in folders by a hash of their key."""
    _in_buckets(df, keys, buckets).repartition("bucket").write.partitionBy("bucket").parquet(path)


def upsert_buckets(updates: DataFrame, path: str, keys: Sequence[str], buckets: int = PARTITION_SPREAD) -> None:
    """Merges ``updates`` into a table that ``write_buckets`` made with the same keys and buckets.

    Only buckets that an update falls into are read and replaced, all other files stay
    as they are. The merged rows are written apart first, never over the files being
    read. Keys are treated as in ``upsert``; the same updates again change nothing.
    """
    spark = updates.sparkSession
    updates = _in_buckets(updates, keys, buckets)
    touched = [row.bucket for row in updates.select("bucket").distinct().collect()]  # at most one row a bucket
    table = spark.read.schema(updates.schema).parquet(path).where(F.col("bucket").isin(touched))
    apart = scratch_dir(spark, "upsert")
    upsert(table, updates, keys).write.parquet(apart)
    (spark.read.schema(updates.schema).parquet(apart).repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def write_new_version(df: DataFrame, base: str, version: str, source: str | None = None,
                      fmt: str = "parquet") -> str:
    """Writes ``df`` as ``base/version=<version>``; never over the version being read."""
    path = f"{base.rstrip('/')}/version={version}"
    if source is not None and source.rstrip("/") == path:
        raise ValueError("refusing to overwrite the version being read")
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def with_earlier_snapshots(df: DataFrame, path: str) -> DataFrame:
    """Files the rows of a landed feed under ``path`` by snapshot date and returns all rows kept there.

    The dates in ``df`` replace what was kept for them; other dates stay.
    """
    (df.withColumn("_snapshot", snapshot_date("source_file")).write.mode("overwrite").partitionBy("_snapshot")
     .option("partitionOverwriteMode", "dynamic").parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
