"""Column derivations on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tenantlens.functions.derive import (
    composite_key,
    connection_fields,
    elapsed_days,
    is_reporting_license,
    json_has_key,
    landed_feed,
    recency_status,
    snapshot_parts,
)


def test_snapshot_parts_plain_key_value_and_invalid(spark):
    paths = ["activity/2025/06/01/20250601_00000.json", "catalog/scans/yyyy=2025/mm=09/dd=01/x.json",
             "gateways/2025/13/01/status.json", "graph/users.json", "a/2025/02/30/f.json", None]
    df = spark.createDataFrame([(p,) for p in paths], "source_file string")
    parts = snapshot_parts("source_file")
    rows = df.select("source_file", *[v.alias(k) for k, v in parts.items()],
                     landed_feed("source_file").alias("feed")).collect()
    got = {r.source_file: r for r in rows}
    assert got[paths[0]].snapshot_date == dt.date(2025, 6, 1) and got[paths[0]].file_name == "20250601_00000.json"
    assert got[paths[0]].feed == "activity"
    assert got[paths[1]].year == 2025 and got[paths[1]].month == 9 and got[paths[1]].feed == "catalog/scans"
    for bad in (paths[2], paths[3], paths[4]):
        assert got[bad].snapshot_date is None and got[bad].year is None and got[bad].day is None
    assert got[paths[3]].file_name == "users.json" and got[paths[3]].feed is None


def test_composite_key_keeps_separator_for_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    assert [r.k for r in df.select(composite_key("x", "y", "z").alias("k")).collect()] == ["a||c", "||"]


def test_json_has_key_at_any_depth_only_as_member(spark):
    # made-up error documents for the test
    texts = ['{"a":{"culprit":1}}', '{"list":[{"x":1},{"culprit":{"k":2}}]}', '{"msg":"culprit: here"}',
             '{"msg":"\\"culprit\\":"}', '{"culprit":null}', '[{"culprit":1}]', 'not json {', None, '{"Culprit":1}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.h for r in df.select(json_has_key("t", "culprit").alias("h")).collect()]
    assert got == [True, True, False, False, True, True, False, False, False]


def test_recency_buckets_use_whole_elapsed_days(spark):
    as_of = dt.datetime(2025, 12, 1)
    rows = [(as_of - dt.timedelta(days=30, hours=23),), (as_of - dt.timedelta(days=31),),
            (as_of - dt.timedelta(days=90, hours=1),), (as_of - dt.timedelta(days=91),), (None,)]
    df = spark.createDataFrame(rows, "last timestamp")
    days = elapsed_days("last", F.lit(as_of))
    got = df.select(days.alias("d"), recency_status(days).alias("s")).collect()
    assert [r.d for r in got] == [30, 31, 90, 91, None]
    assert [r.s for r in got] == ["Active last 30 days", "Inactive 31-90 days", "Inactive 31-90 days",
                                  "Inactive 90+ days", "Never active"]


def test_reporting_licence_flag(spark):
    parts = ["POWER_BI_PRO", "power_bi_standard", "PBI_PREMIUM_PER_USER", "MAIL_BASIC", None]
    df = spark.createDataFrame([(p,) for p in parts], "p string")
    assert [r.f for r in df.select(is_reporting_license("p").alias("f")).collect()] == [True, True, True, False, False]


def test_connection_fields_junk_acts_as_empty_object(spark):
    texts = ['{"server":"s1","database":"d1"}', "junk", None, '[1,2]', '{"url":"u","port":5}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    cols = connection_fields("t")
    rows = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert rows[0].Server == "s1" and rows[0].Database == "d1" and rows[0].Url is None
    assert [r.ConnectionDetails for r in rows[1:4]] == ["{}", "{}", "{}"]
    assert rows[4].Url == "u" and rows[4].ConnectionDetails == '{"url":"u","port":5}'


def test_connection_text_keeps_types(spark):
    df = spark.createDataFrame([('{"port": 5, "server": "s", "tls": true, "list": [1, "a"], "none": null}',), ("junk",), (None,)], "t string")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in connection_fields("t", ["Server"]).items()]).collect()]
    assert got == [("s", '{"port":5,"server":"s","tls":true,"list":[1,"a"],"none":null}'), (None, "{}"), (None, "{}")]
