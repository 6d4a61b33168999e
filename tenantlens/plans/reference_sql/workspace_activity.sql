-- Per current workspace: events, failed events, distinct users, last event, days since it and a recency bucket.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), cur AS (
    SELECT * FROM entries WHERE ws IS NOT NULL AND ws.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws.id ORDER BY SnapshotDate DESC, source_file DESC, ws_pos DESC) = 1
), report_time AS (
    SELECT date_trunc('day', max(TRY_CAST(CreationTime AS TIMESTAMP))) + INTERVAL 1 DAY AS as_of
    FROM activity_events
), ev AS (
    SELECT Id, IsSuccess, UserId, WorkspaceId, TRY_CAST(CreationTime AS TIMESTAMP) AS ts
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, CreationTime DESC NULLS LAST, IsSuccess DESC NULLS LAST, UserId DESC NULLS LAST, WorkspaceId DESC NULLS LAST) = 1
), a AS (
    SELECT WorkspaceId, count(*) AS EventCount, count(*) FILTER (WHERE IsSuccess IS NOT TRUE) AS FailedCount,
           count(DISTINCT UserId) AS DistinctUsers, max(ts) AS LastActivity
    FROM ev
    WHERE WorkspaceId IS NOT NULL AND ts <= (SELECT as_of FROM report_time)
    GROUP BY WorkspaceId
), w AS (
    SELECT ws.id AS WorkspaceId, ws.name AS WorkspaceName, ws.type AS WorkspaceType, ws.state AS State, ws.capacityId AS CapacityId FROM cur
), j AS (
    SELECT w.*, coalesce(a.EventCount, 0) AS EventCount, coalesce(a.FailedCount, 0) AS FailedCount,
           coalesce(a.DistinctUsers, 0) AS DistinctUsers, a.LastActivity,
           datesub('day', a.LastActivity, (SELECT as_of FROM report_time)) AS DaysSinceLastActivity
    FROM w LEFT JOIN a ON w.WorkspaceId = a.WorkspaceId
)
SELECT WorkspaceId, WorkspaceName, WorkspaceType, State, CapacityId, EventCount, FailedCount, DistinctUsers, LastActivity,
       DaysSinceLastActivity,
       CASE WHEN DaysSinceLastActivity IS NULL THEN 'No activity'
            WHEN DaysSinceLastActivity <= 30 THEN 'Active last 30 days'
            WHEN DaysSinceLastActivity <= 90 THEN 'Inactive 31-90 days'
            ELSE 'Inactive 90+ days' END AS ActivityStatus
FROM j
