-- Events, failed events and distinct users per UTC day.
WITH ev AS (
    SELECT Id, UserId, IsSuccess, TRY_CAST(CreationTime AS TIMESTAMP) AS ts
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, CreationTime DESC NULLS LAST, IsSuccess DESC NULLS LAST, UserId DESC NULLS LAST) = 1
)
SELECT date_trunc('day', ts) AS period_start, count(*) AS event_count,
       count(*) FILTER (WHERE IsSuccess IS NOT TRUE) AS failed_count,
       count(DISTINCT UserId) AS user_count
FROM ev WHERE ts IS NOT NULL
GROUP BY 1
