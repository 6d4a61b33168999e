"""Refresh attempts melted by position and counted as retries, on rows made up for the tests."""

from __future__ import annotations

from tenantlens.plans.refresh import refresh_attempt_fields, refresh_retries

ATTEMPT = "struct<attemptId:bigint,type:string,startTime:string,endTime:string,serviceExceptionJson:string>"
SCHEMA = ("id bigint, requestId string, refreshType string, status string, startTime string, endTime string, serviceExceptionJson string, "
          f"workspace_id string, workspace_name string, dataset_id string, dataset_name string, refreshAttempts array<{ATTEMPT}>, source_file string")


def test_attempts_by_position(spark):
    start, end = "2025-11-01T10:00:00.000Z", "2025-11-01T10:00:01.500Z"
    run = lambda day, *attempts: (1, *[None] * 8, "d", None, list(attempts), f"refreshes/2025/11/{day:02d}/a.json")
    rows = spark.createDataFrame([run(1, (7, "Data", start, None, "junk")), run(2, (7, "Data", start, end, None), None, (9, "Query", end, start, None))], SCHEMA)
    fields = {tuple(r) for r in refresh_attempt_fields(rows).collect()}
    assert len(fields) == 10
    assert {(1, 1, "attemptId", "7"), (1, 1, "endTime", end), (1, 1, "serviceExceptionJson", None), (1, 3, "type", "Query")} <= fields
    assert {tuple(r) for r in refresh_retries(rows).collect()} == {("d", 1, 1, 1, 1.5, 1.5), ("d", 3, 1, 0, 0.0, 0.0)}
