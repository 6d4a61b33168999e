"""Capacity load from the metrics feed: usage windows and hourly pressure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.derive import snapshot_date, utc_timestamp
from tenantlens.operators.snapshots import latest_per_key
from tenantlens.plans.gateway import capacity_list
from tenantlens.sources.tables import read_table

#: Percentages that, above the window's threshold, mean delayed or rejected requests.
PRESSURE = {"DelayedWindows": "Interactive_Delay_Pct", "RejectedWindows": "Interactive_Rejection_Pct",
            "BackgroundRejectedWindows": "Background_Rejection_Pct"}


def capacity_usage_windows(metrics: DataFrame) -> DataFrame:
    """Distinct usage, throttling and window values of each capacity; nulls are values.

    A window that lands again unchanged in a later file collapses with its first copy.
    """
    return metrics.drop("source_file").distinct()


def _number(name: str) -> Column:
    """The column, with NaN as null."""
    return F.when(~F.isnan(name), F.col(name))


def capacity_pressure(metrics: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per capacity and clock hour: units used and available, and windows under pressure.

    A window landed several times counts once, as its newest file has it. Windows
    without a readable start are left out.
    """
    numbers = ["CUs", "CU_Limit", "Threshold", *PRESSURE.values()]
    rows = metrics.select("capacityId", "WindowStartTime", "source_file", snapshot_date("source_file").alias("_date"),
                          *[_number(name).alias(name) for name in numbers])
    windows = latest_per_key(rows, ["capacityId", "WindowStartTime"], ["_date", "source_file", *numbers], drop_null_keys=False)
    hourly = windows.withColumn("HourStart", F.date_trunc("HOUR", utc_timestamp("WindowStartTime"))) \
        .where("HourStart is not null").groupBy(F.col("capacityId").alias("CapacityId"), "HourStart").agg(
            F.count(F.lit(1)).cast("bigint").alias("Windows"), F.sum("CUs").alias("UsedCUs"), F.sum("CU_Limit").alias("LimitCUs"),
            *[F.count_if(F.col(pct) > F.col("Threshold")).cast("bigint").alias(name) for name, pct in PRESSURE.items()])
    names = capacity_list(capacities).select("CapacityId", "CapacityName")
    return hourly.join(names, "CapacityId", "left").select(
        "CapacityId", "HourStart", "CapacityName", "Windows", "UsedCUs", "LimitCUs",
        F.try_divide("UsedCUs", "LimitCUs").alias("Utilisation"), *PRESSURE)


# ---------------------------------------------------------------- jobs over a feed root

def run_capacity_usage_windows(spark: SparkSession, root: str) -> DataFrame:
    return capacity_usage_windows(read_table(spark, root, "capacity_metrics"))


def run_capacity_pressure(spark: SparkSession, root: str) -> DataFrame:
    return capacity_pressure(read_table(spark, root, "capacity_metrics"), read_table(spark, root, "capacities"))
