"""Planned times, followers and changes of the estate on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from tenantlens.operators.timeline import with_followers
from tenantlens.plans.monitoring import missed_refreshes, refresh_concurrency


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_followers_equal_brute_force(spark):
    pick = random.Random(3)
    moment = lambda: at("2025-03-01") + dt.timedelta(hours=pick.randrange(0, 24 * 9, 3))
    points = sorted({(pick.choice("abc"), moment()) for _ in range(40)} | {("quiet", moment())})
    hits = [(pick.choice("abcd"), moment()) for _ in range(30)]
    hits += hits[:5]
    expected = set()
    for key, time in points:
        following = min((t for k, t in points if k == key and t > time), default=dt.datetime.max)
        expected.add((key, time, any(k == key and time <= t < following for k, t in hits), max((t for k, t in hits if k == key), default=None)))
    schema = "key string, at timestamp"
    found = with_followers(spark.createDataFrame(points, schema), spark.createDataFrame(hits, schema), "key").collect()
    assert len(found) == len(points) and {tuple(r) for r in found} == expected


def missed(spark, slots, starts, start, end) -> dict:
    planned = spark.createDataFrame(slots, "DatasetId string, LocalTimeZoneId string, RefreshScheduleDay string, RefreshScheduleTime string")
    runs = spark.createDataFrame(starts, "dataset_id string, refreshType string, startTime string")
    return {r.DatasetId: tuple(r)[1:] for r in missed_refreshes(planned, runs, start, end).collect()}


def test_missed_refreshes(spark):
    slots = [("a", None, "Monday", "08:00"), ("a", "No Such Zone", "Monday", "08:00"), ("a", "UTC", "Thursday", "20:00"), ("a", None, "Monday", "8 o'clock"),
             ("b", "India Standard Time", "Monday", "05:00"), ("c", None, "Noday", "08:00"), (None, None, "Monday", "25:00")]
    # Two Mondays (2 and 9 June 2025) and one Thursday. The first run of a is late, the second was started by hand.
    starts = [("a", "Scheduled", "2025-06-04T23:00:00.000Z"), ("a", "OnDemand", "2025-06-05T20:00:00.000Z"), ("a", "Scheduled", "2025-06-09T08:00:00.000Z"),
              ("b", "Scheduled", "2025-06-08T23:29:59.000Z"), ("b", "Scheduled", None), (None, "Scheduled", "2025-06-02T08:00:00.000Z")]
    assert missed(spark, slots, starts, "2025-06-02 00:00:00", "2025-06-10 00:00:00") == {
        "a": (3, 1, at("2025-06-05 20:00")), "b": (1, 1, at("2025-06-08 23:30"))}


def test_planned_times_follow_the_clock(spark):
    """Berlin skips 02:30 on 30 March 2025 and has it twice on 26 October."""
    slot = [("a", "W. Europe Standard Time", "Sunday", "02:30")]
    assert missed(spark, slot, [], "2025-03-30 00:00:00", "2025-03-31 00:00:00") == {"a": (1, 1, at("2025-03-30 01:30"))}
    assert missed(spark, slot, [], "2025-10-26 00:00:00", "2025-10-27 00:00:00") == {"a": (1, 1, at("2025-10-26 00:30"))}


def test_runs_that_touch_do_not_overlap(spark):
    times = [("08:10", "08:30"), ("08:30", "10:00"), ("08:40", "08:45"), ("08:50", "08:50"), ("08:50", None)]
    rows = [(k, "w", f"2025-06-02T{a}:00.000Z", b and f"2025-06-02T{b}:00.000Z") for k, (a, b) in enumerate(times)]
    runs = spark.createDataFrame(rows + rows[:1], "id long, workspace_id string, startTime string, endTime string")
    found = refresh_concurrency(runs, spark.createDataFrame([("v", "c")], "WorkspaceId string, CapacityId string")).orderBy("HourStart").collect()
    assert [tuple(r) for r in found] == [(None, at("2025-06-02 08:00"), 3, 3, 2, 3300.0), (None, at("2025-06-02 09:00"), 1, 0, 1, 3600.0)]
