-- One row per run and snapshot with key, UTC times, date key and clock text.
WITH runs AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM dataset_refreshes) AS s)
    QUALIFY row_number() OVER (PARTITION BY id, SnapshotDate ORDER BY source_file DESC, requestId DESC NULLS LAST, refreshType DESC NULLS LAST, status DESC NULLS LAST, startTime DESC NULLS LAST, endTime DESC NULLS LAST, serviceExceptionJson DESC NULLS LAST, workspace_id DESC NULLS LAST, workspace_name DESC NULLS LAST, dataset_id DESC NULLS LAST, dataset_name DESC NULLS LAST, refreshAttempts DESC NULLS LAST) = 1
)
SELECT CAST(id AS VARCHAR) || '-' || strftime(SnapshotDate, '%Y%m%d') AS RefreshKey, id, requestId, refreshType, status,
       TRY_CAST(startTime AS TIMESTAMP) AS StartTimeUtc, TRY_CAST(endTime AS TIMESTAMP) AS EndTimeUtc,
       strftime(TRY_CAST(startTime AS TIMESTAMP), '%Y%m%d') AS StartDateKey,
       strftime(TRY_CAST(startTime AS TIMESTAMP), '%-I:%M:%S %p') AS StartClock, workspace_id, dataset_id, SnapshotDate
FROM runs
