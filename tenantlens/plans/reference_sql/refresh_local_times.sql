-- Run start and end in UTC and as wall-clock time in two region zones.
WITH runs AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM dataset_refreshes) AS s)
    QUALIFY row_number() OVER (PARTITION BY id, SnapshotDate ORDER BY source_file DESC, requestId DESC NULLS LAST, refreshType DESC NULLS LAST, status DESC NULLS LAST, startTime DESC NULLS LAST, endTime DESC NULLS LAST, serviceExceptionJson DESC NULLS LAST, workspace_id DESC NULLS LAST, workspace_name DESC NULLS LAST, dataset_id DESC NULLS LAST, dataset_name DESC NULLS LAST, refreshAttempts DESC NULLS LAST) = 1
), z AS (SELECT unnest(['Europe/Berlin', 'America/Los_Angeles']) AS zone)
SELECT id, SnapshotDate, zone, TRY_CAST(startTime AS TIMESTAMP) AS StartTimeUtc, TRY_CAST(endTime AS TIMESTAMP) AS EndTimeUtc,
       timezone(zone, timezone('UTC', TRY_CAST(startTime AS TIMESTAMP))) AS StartTimeLocal,
       timezone(zone, timezone('UTC', TRY_CAST(endTime AS TIMESTAMP))) AS EndTimeLocal
FROM runs, z
