"""Response pages and snapshots whose fields differ, on texts made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tenantlens.operators.schemas import union_snapshots
from tenantlens.plans.consolidation import consolidate_feeds, page_items

OLD, NEW = "users/2025/11/01/a.json", "users/2025/11/08/a.json"


def _pages(spark, *pages):
    return spark.createDataFrame([(f, p if isinstance(p, str) else json.dumps(p)) for f, p in pages], "source_file string, page string")


def test_page_items_keep_their_places_and_bad_pages_are_set_aside(spark):
    pages = _pages(spark, (OLD, {"value": [{"id": "a"}, None, {"id": "b"}]}), (NEW, {"value": []}), (NEW, '{"value": [{"id"'),
                   (NEW, {"items": [{"id": "c"}]}), (NEW, {"value": {"id": "d"}}), (NEW, {"value": [{"id": "e"}, 5]}))
    items, rejected = page_items(pages)
    found = items.select("page_pos", F.try_variant_get("item", "$.id", "string")).collect()
    assert sorted(map(tuple, found)) == [(0, "a"), (2, "b")]
    assert sorted(r.reason for r in rejected.collect()) == ["an item is not an object", "no list value", "no list value", "not valid JSON"]
    events, _ = page_items(_pages(spark, (OLD, {"activityEventEntities": [{"Id": "x"}]})), "activityEventEntities")
    assert events.count() == 1


def test_fields_that_come_go_and_change_type_make_one_table(spark, scratch):
    pages = _pages(spark, (OLD, {"value": [{"id": "a", "seats": 3, "plan": {"name": "P"}}, {"id": "a", "seats": 3, "plan": {"name": "P"}}]}),
                   (NEW, {"value": [{"id": "b", "seats": "many", "plan": {"name": "Q", "days": [1, 2.5]}, "city": "Ulm", "gone": None}]}), (NEW, "cut off"))
    report = consolidate_feeds(spark, {"users": pages, "empty": _pages(spark, (OLD, {"value": []}))}, f"{scratch}/feeds", {"users": "id string, seats bigint, mail string"})
    first, last = dt.date(2025, 11, 1), dt.date(2025, 11, 8)
    assert {tuple(r) for r in report.collect()} == {
        ("users", "id", 3, first, last), ("users", "seats", 3, first, last), ("users", "plan", 3, first, last),
        ("users", "city", 1, last, last), ("users", "gone", 0, None, None)}
    rows = spark.read.parquet(f"{scratch}/feeds/users").select("id", "seats", "mail", "plan.name", "plan.days", "city", "source_file").collect()
    assert sorted(map(tuple, rows)) == [("a", "3", None, "P", None, None, OLD)] * 2 + [("b", "many", None, "Q", [1.0, 2.5], "Ulm", NEW)]
    assert [(r.feed, r.page) for r in spark.read.parquet(f"{scratch}/feeds/rejected_pages").collect()] == [("users", "cut off")]


def test_pages_are_read_a_third_time_only_to_set_some_aside(spark, scratch):
    read = {}
    def counted(name, *pages):
        read[name] = spark.sparkContext.accumulator(0)
        def count(batches):
            for batch in batches:
                read[name].add(batch.num_rows)
                yield batch
        return _pages(spark, *pages).mapInArrow(count, "source_file string, page string")

    good = (OLD, {"value": [{"id": "a"}]})
    consolidate_feeds(spark, {"good": counted("good", good), "cut": counted("cut", good, (NEW, "cut off"))}, f"{scratch}/feeds").collect()
    assert {name: count.value for name, count in read.items()} == {"good": 2, "cut": 6}
    assert [(r.feed, r.page) for r in spark.read.parquet(f"{scratch}/feeds/rejected_pages").collect()] == [("cut", "cut off")]


def test_union_of_days_with_other_columns_and_types(spark):
    monday = spark.createDataFrame([(1, 5, (1, "x"), [1])], "id int, size int, owner struct<rank:int,name:string>, days array<int>")
    tuesday = spark.createDataFrame([(2**40, None, 0.5, True), (2**40, None, 0.5, True)], "id bigint, owner struct<name:string,mail:string>, size double, live boolean")
    wednesday = spark.createDataFrame([(3, "big", [2**40])], "id int, size string, days array<bigint>")
    rows = union_snapshots(monday, tuesday, wednesday)
    assert [f.dataType.simpleString() for f in rows.schema] == ["bigint", "string", "struct<rank:int,name:string,mail:string>", "array<bigint>", "boolean"]
    found = sorted((r.id, r.size, tuple(r.owner) if r.owner else None, r.days, r.live) for r in rows.collect())
    assert found == [(1, "5", (1, "x", None), [1], None), (3, "big", None, [2**40], None)] + [(2**40, "0.5", None, None, True)] * 2
