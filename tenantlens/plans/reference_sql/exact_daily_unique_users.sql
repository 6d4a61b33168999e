-- Exact distinct users per UTC day, the figure the daily estimates approximate.
SELECT CAST(TRY_CAST(CreationTime AS TIMESTAMP) AS DATE) AS event_date,
       CAST(count(DISTINCT UserId) AS DOUBLE) AS user_estimate
FROM activity_events
WHERE UserId IS NOT NULL AND TRY_CAST(CreationTime AS TIMESTAMP) IS NOT NULL
GROUP BY 1
