"""One typed table per feed, out of the response pages as the service sent them.

A page is a JSON text whose items field lists entities. Fields come and go over time,
and a field can change its type. So pages are parsed as variant values, the type of
each field is taken from all pages of the feed, and every record is then read with
that one schema. Pages are read twice, once for the types and once for the records,
which moves no text between tasks. Rejected pages are counted on the way; only feeds
that have any are read a third time, to set them aside.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantlens.functions.derive import snapshot_date
from tenantlens.operators.schemas import common_type

#: Where pages list their items, unless it is ``value``.
ITEMS_FIELDS = {"activity_events": "activityEventEntities"}
REJECTED_SCHEMA = "feed string, source_file string, page string, reason string"
REPORT_SCHEMA = "Feed string, Field string, Records bigint, FirstDate date, LastDate date"


def page_items(pages: DataFrame, items_field: str = "value", seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """(items, rejected) of page texts ``pages`` (source_file, page).

    Items are source_file, page_pos (place in the page's list, from 0) and item, a
    variant. Null items are left out. A page that is not valid JSON, lacks a list under
    ``items_field`` or lists something else than objects gives no items; it is rejected
    whole, as source_file, page and reason. ``seen`` gets the number of rejected pages,
    as ``rejected``, from the first action that reads all items.
    """
    parsed = pages.select("source_file", "page", F.try_parse_json("page").alias("json"))
    parsed = parsed.withColumn("items", F.try_variant_get("json", f"$.{items_field}", "array<variant>"))
    is_object = lambda item: F.try_variant_get(item, "$", "map<string,variant>").isNotNull()
    reason = (F.when(F.col("json").isNull(), "not valid JSON").when(F.col("items").isNull(), f"no list {items_field}")
              .when(F.exists("items", lambda item: ~F.is_variant_null(item) & ~is_object(item)), "an item is not an object"))
    parsed = parsed.withColumn("reason", reason)
    counted = parsed.observe(seen, F.count("reason").alias("rejected")) if seen else parsed
    items = counted.where("reason is null").select("source_file", F.posexplode("items").alias("page_pos", "item"))
    return items.where(~F.is_variant_null("item")), parsed.where("reason is not null").select("source_file", "page", "reason")


def _plain(dtype: T.DataType) -> T.DataType:
    """A type found in variants as a column type: mixed values are text, numbers with a fraction double."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_plain(dtype.elementType))
    if isinstance(dtype, T.DecimalType) and dtype.scale:
        return T.DoubleType()
    return T.StringType() if isinstance(dtype, T.VariantType) else dtype


def _without_void(dtype: T.DataType) -> T.DataType:
    """Fields and lists that never held a value become text."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _without_void(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_without_void(dtype.elementType))
    return T.StringType() if isinstance(dtype, T.NullType) else dtype


def sent_fields(items: DataFrame) -> T.StructType:
    """The fields that any item carries, each with the type that holds all of its values."""
    found = items.select(F.schema_of_variant_agg("item")).first()[0]
    # Variants call a struct an object; a field name in backquotes may hold that word too.
    found = re.sub(r"(`(?:[^`]|``)*`)|OBJECT<", lambda match: match[1] or "STRUCT<", found)
    dtype = T.DataType.fromDDL(found)
    return _plain(dtype) if isinstance(dtype, T.StructType) else T.StructType()


def typed_records(items: DataFrame, fields: T.StructType) -> DataFrame:
    """Items as rows of ``fields`` and their source_file; what an item lacks is null."""
    return items.select("source_file", F.col("item").cast(fields).alias("item")).select(*(F.col("item").getField(f.name).alias(f.name) for f in fields), "source_file")


def field_report(feed: str, records: DataFrame, fields: list[str]) -> DataFrame:
    """For each field the records that have it, and their first and last snapshot date."""
    dated = records.withColumn("_date", snapshot_date("source_file"))
    def of(name: str):
        sent = F.when(F.col(f"`{name}`").isNotNull(), F.col("_date"))
        return F.struct(F.lit(name).alias("Field"), F.count(F.col(f"`{name}`")).alias("Records"), F.min(sent).alias("FirstDate"), F.max(sent).alias("LastDate"))
    row = dated.agg(*(of(name).alias(f"field{k}") for k, name in enumerate(fields)))
    return row.select(F.explode(F.array(*row.columns)).alias("f")).select(F.lit(feed).alias("Feed"), "f.*")


def consolidate_feeds(spark: SparkSession, pages: Mapping[str, DataFrame], target: str,
                      declared: Mapping[str, str] | None = None) -> DataFrame:
    """Write one typed table per feed below ``target`` and report when each field was sent.

    ``pages`` maps feeds to their page texts (source_file, page). ``declared`` gives
    fields and types (as DDL) that a feed's table has in any case; a declared type
    widens if values came that it cannot hold. Tables are ``target/<feed>``; pages
    that could not be read are set aside in ``target/rejected_pages``. None of
    them may exist yet.
    """
    reports, rejects = [], [spark.createDataFrame([], REJECTED_SCHEMA)]
    for feed, texts in pages.items():
        seen = Observation()
        items, rejected = page_items(texts, ITEMS_FIELDS.get(feed, "value"), seen)
        sent = sent_fields(items)
        fields = common_type(T.StructType.fromDDL(declared[feed]), sent) if feed in (declared or {}) else sent
        table = typed_records(items, _without_void(fields))
        table.write.parquet(f"{target}/{feed}")
        if seen.get["rejected"]:
            rejects.append(rejected.select(F.lit(feed).alias("feed"), "*"))
        if sent.fields:
            reports.append(field_report(feed, spark.read.schema(table.schema).parquet(f"{target}/{feed}"), sent.names))
    reduce(DataFrame.unionByName, rejects).write.parquet(f"{target}/rejected_pages")
    return reduce(DataFrame.unionByName, reports) if reports else spark.createDataFrame([], REPORT_SCHEMA)
