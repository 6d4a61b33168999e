"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantlens.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once and return the written table.

    Later steps read the files instead of recomputing the frame, and a lost
    executor costs only the tasks it was running.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
