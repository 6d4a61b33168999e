-- Completed refreshes of each model, and those replaced before anyone used the data.
WITH done AS (
    SELECT dataset_id, CAST(TRY_CAST(startTime AS TIMESTAMPTZ) AS TIMESTAMP) AS s, CAST(TRY_CAST(endTime AS TIMESTAMPTZ) AS TIMESTAMP) AS e
    FROM (SELECT DISTINCT dataset_id, id, startTime, endTime FROM dataset_refreshes WHERE status = 'Completed')
), uses AS (
    SELECT DISTINCT DatasetId AS dataset_id, TRY_CAST(CreationTime AS TIMESTAMP) AS t FROM activity_events
    WHERE IsSuccess AND Operation IN ('ViewReport', 'ExportReport', 'AnalyzeInExcel') AND TRY_CAST(CreationTime AS TIMESTAMP) IS NOT NULL
), ends AS (
    SELECT dataset_id, e, lead(e) OVER (PARTITION BY dataset_id ORDER BY e) AS following
    FROM (SELECT DISTINCT dataset_id, e FROM done WHERE s <= e)
), verdicts AS (
    SELECT dataset_id, e, EXISTS (SELECT 1 FROM uses AS u WHERE u.dataset_id = ends.dataset_id AND u.t >= e AND (following IS NULL OR u.t < following)) AS used
    FROM ends
)
SELECT dataset_id, count(*) AS Refreshes, count(*) FILTER (NOT used) AS UnreadRefreshes, sum(epoch_us(e) - epoch_us(s)) / 1e6 AS RefreshSeconds,
       coalesce(sum(epoch_us(e) - epoch_us(s)) FILTER (NOT used), 0) / 1e6 AS UnreadSeconds,
       (SELECT max(t) FROM uses AS u WHERE u.dataset_id = d.dataset_id) AS LastUse
FROM done AS d JOIN verdicts USING (dataset_id, e) WHERE s <= e GROUP BY dataset_id
