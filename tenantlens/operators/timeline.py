"""Which points in time are followed by something before the next one comes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_followers(points: DataFrame, hits: DataFrame, key: str) -> DataFrame:
    """``points`` with two more columns: ``followed`` and ``last_hit``.

    Both inputs have ``key`` and a timestamp ``at``; (key, at) is unique in ``points``.
    A point is followed if a hit of its key falls at or after it and before the key's
    next point. ``last_hit`` is the time of the key's latest hit, before its points or
    after them.

    Hits are put in order within single days, so a key with very many of them is spread
    over as many tasks as it has days. Only points and the first entry of each day go on
    to be put in order per key, which settles the last point of each day.
    """
    entries = points.withColumn("is_hit", F.lit(False)).unionByName(
        hits.select(key, "at").distinct().withColumn("is_hit", F.lit(True)), allowMissingColumns=True)
    entries = entries.withColumn("day", F.to_date("at"))
    day = Window.partitionBy(key, "day")
    in_day, in_all = day.orderBy("at", "is_hit"), Window.partitionBy(key).orderBy("at", "is_hit")
    kept = entries.select(
        "*", F.lead("is_hit").over(in_day).alias("next_in_day"), F.row_number().over(in_day).alias("place"),
        F.max(F.when(F.col("is_hit"), F.col("at"))).over(day).alias("day_hit")).where("not is_hit or place = 1")
    marked = kept.select(
        *points.columns, "is_hit", F.coalesce("next_in_day", F.lead("is_hit").over(in_all), F.lit(False)).alias("followed"),
        F.max("day_hit").over(Window.partitionBy(key)).alias("last_hit"))
    return marked.where("not is_hit").drop("is_hit")
