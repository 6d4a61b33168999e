WITH listed AS (
    SELECT DISTINCT dataset_id, id, refreshAttempts FROM dataset_refreshes
), attempts AS (
    SELECT dataset_id, id, unnest(refreshAttempts) AS a, unnest(generate_series(1, len(refreshAttempts))) AS n FROM listed
), each AS (
    SELECT dataset_id, id, n, bool_or(a.serviceExceptionJson IS NOT NULL) AS failed,
           min(TRY_CAST(replace(a.startTime, 'Z', '') AS TIMESTAMP)) AS s, max(TRY_CAST(replace(a.endTime, 'Z', '') AS TIMESTAMP)) AS e
    FROM attempts WHERE a IS NOT NULL GROUP BY ALL
), timed AS (
    SELECT *, CASE WHEN e > s THEN epoch_us(e) - epoch_us(s) ELSE 0 END AS us FROM each
)
SELECT dataset_id, CAST(n AS INTEGER) AS AttemptNumber, count(*) AS Attempts, count(*) FILTER (failed) AS FailedAttempts,
       sum(us) / 1e6 AS AttemptSeconds, coalesce(sum(us) FILTER (failed), 0) / 1e6 AS LostSeconds
FROM timed GROUP BY dataset_id, n
