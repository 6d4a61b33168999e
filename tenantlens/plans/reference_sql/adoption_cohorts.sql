-- Users by the month of their first event, and how many are active in each month since.
WITH months AS (
    SELECT DISTINCT lower(UserId) AS u, CAST(date_trunc('month', TRY_CAST(CreationTime AS TIMESTAMP)) AS DATE) AS m FROM activity_events
    WHERE UserId <> '' AND TRY_CAST(CreationTime AS TIMESTAMP) IS NOT NULL
), firsts AS (SELECT u, min(m) AS c FROM months GROUP BY u), sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c), grid AS (
    SELECT c, n, CAST(unnest(generate_series(c, (SELECT max(m) FROM months), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes
), active AS (SELECT c, m, count(*) AS a FROM months JOIN firsts USING (u) GROUP BY c, m)
SELECT c AS CohortMonth, m AS ActivityMonth, n AS CohortUsers, coalesce(a, 0) AS ActiveUsers, coalesce(a, 0) / n AS ReturnRate
FROM grid LEFT JOIN active USING (c, m)
