-- Events from midnight of the last run's day (a week before as_of) through as_of, repeats kept.
WITH report_time AS (
    SELECT date_trunc('day', max(TRY_CAST(CreationTime AS TIMESTAMP))) + INTERVAL 1 DAY AS as_of
    FROM activity_events
), ev AS (
    SELECT Id, TRY_CAST(CreationTime AS TIMESTAMP) AS CreationTime, source_file FROM activity_events
)
SELECT Id, CreationTime, CAST(CreationTime AS DATE) AS event_date, source_file
FROM ev
WHERE CreationTime >= date_trunc('day', (SELECT as_of FROM report_time) - INTERVAL 7 DAY)
  AND CreationTime <= (SELECT as_of FROM report_time)
