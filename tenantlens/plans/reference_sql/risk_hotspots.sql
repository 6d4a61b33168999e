-- Top 10 activities and users by failed events and client addresses by events.
WITH ev AS (
    SELECT * FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ClientIP DESC NULLS LAST, IsSuccess DESC NULLS LAST, UserId DESC NULLS LAST) = 1
), counts AS (
    SELECT 'Activity' AS dimension, Activity AS value, count(*) FILTER (WHERE IsSuccess IS NOT TRUE) AS metric
    FROM ev WHERE Activity IS NOT NULL GROUP BY Activity
    UNION ALL
    SELECT 'UserId', UserId, count(*) FILTER (WHERE IsSuccess IS NOT TRUE)
    FROM ev WHERE UserId IS NOT NULL GROUP BY UserId
    UNION ALL
    SELECT 'ClientIP', ClientIP, count(*)
    FROM ev WHERE ClientIP IS NOT NULL AND ClientIP <> '' GROUP BY ClientIP
), ranked AS (
    SELECT dimension, value, metric,
           row_number() OVER (PARTITION BY dimension ORDER BY metric DESC, value COLLATE "binary" ASC) AS rnk
    FROM counts WHERE metric > 0
)
SELECT dimension, CAST(rnk AS INTEGER) AS rank, value, metric FROM ranked WHERE rnk <= 10
