-- Attempts of each run's current row with errors parsed from their JSON.
WITH cur AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM dataset_refreshes) AS s) WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC, requestId DESC NULLS LAST, refreshType DESC NULLS LAST, status DESC NULLS LAST, startTime DESC NULLS LAST, endTime DESC NULLS LAST, serviceExceptionJson DESC NULLS LAST, workspace_id DESC NULLS LAST, workspace_name DESC NULLS LAST, dataset_id DESC NULLS LAST, dataset_name DESC NULLS LAST, refreshAttempts DESC NULLS LAST) = 1
), x AS (SELECT id, requestId, unnest(refreshAttempts) AS a FROM cur)
SELECT id, requestId, a.attemptId AS attemptId, a.type AS type, TRY_CAST(a.startTime AS TIMESTAMP) AS AttemptStart,
       TRY_CAST(a.endTime AS TIMESTAMP) AS AttemptEnd, json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(a.serviceExceptionJson) THEN a.serviceExceptionJson END) = 'OBJECT' THEN a.serviceExceptionJson END, '$.errorCode') AS errorCode,
       json_extract_string(CASE WHEN json_type(CASE WHEN json_valid(a.serviceExceptionJson) THEN a.serviceExceptionJson END) = 'OBJECT' THEN a.serviceExceptionJson END, '$.errorDescription') AS errorDescription FROM x
