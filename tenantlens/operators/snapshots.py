"""Current state out of snapshot history.

``latest_per_key`` is written as an aggregate (``max_by`` over a total order)
rather than a ``row_number`` window: the aggregate combines on the map side,
so each task ships at most one row per key into the shuffle and a key holding
a third of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.derive import snapshot_date


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   drop_null_keys: bool = True) -> DataFrame:
    """Newest row per key, newest meaning greatest ``order`` (compared left to right).

    Give ``order`` enough columns for a total order; rows equal in all of them
    must be copies. Rows with a null key are left out unless ``drop_null_keys`` is false.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(_cols(order))])
    place = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    src = df
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        src = df.where(cond)
    if not payload:
        return src.select(*keys).distinct()
    if place.keys() >= set(payload):
        # The order holds the whole row, so no column has to be moved twice.
        picked = src.groupBy(*keys).agg(F.max(ordering).alias("_row"))
        return picked.select(*keys, *[F.col("_row")[place[c]].alias(c) for c in payload]).select(*df.columns)
    picked = src.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in payload]).select(*df.columns)


def with_snapshot_date(df: DataFrame, path_col: str = "source_file",
                       name: str = "SnapshotDate") -> DataFrame:
    """Adds the date of the landed path's last three folders."""
    return df.withColumn(name, snapshot_date(path_col))


def latest_snapshot(df: DataFrame, date_col: str = "SnapshotDate") -> DataFrame:
    """All rows of the newest snapshot date.

    The newest date is a scalar subquery: computed once, then used as a plain
    filter, so no join and no shuffle of the snapshot rows.
    """
    newest = df.select(F.max(date_col)).scalar()
    return df.where(F.col(date_col) == newest)


def latest_file(df: DataFrame, date_col: str = "SnapshotDate",
                path_col: str = "source_file") -> DataFrame:
    """All rows of the single greatest file among the files of the newest date."""
    newest = df.select(F.max(F.struct(F.col(date_col), F.col(path_col)))).scalar()
    return df.where(F.struct(F.col(date_col), F.col(path_col)) == newest)


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows with one key are known to be copies."""
    return df.dropDuplicates(list(keys))


def newest_directory_rows(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Rows of a directory export at its newest snapshot date only."""
    return latest_snapshot(with_snapshot_date(df, path_col, "_snap"), "_snap").drop("_snap")
