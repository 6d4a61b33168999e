-- Per current report: views, distinct viewers, last view, days since it and a recency bucket.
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
    SELECT Id, Activity, ArtifactId, UserId, TRY_CAST(CreationTime AS TIMESTAMP) AS ts
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ArtifactId DESC NULLS LAST, CreationTime DESC NULLS LAST, UserId DESC NULLS LAST) = 1
), v AS (
    SELECT ArtifactId AS ReportId, count(*) AS ViewCount, count(DISTINCT UserId) AS DistinctViewers, max(ts) AS LastViewed
    FROM ev
    WHERE Activity = 'ViewReport' AND ArtifactId IS NOT NULL AND ts <= (SELECT as_of FROM report_time)
    GROUP BY ArtifactId
), r AS (SELECT ws.id AS WorkspaceId, ws.name AS WorkspaceName, unnest(ws.reports) AS a FROM cur),
reps AS (SELECT WorkspaceId, WorkspaceName, a.id AS ReportId, a.name AS ReportName, a.datasetId AS DatasetId FROM r WHERE a IS NOT NULL),
j AS (
    SELECT reps.*, coalesce(v.ViewCount, 0) AS ViewCount, coalesce(v.DistinctViewers, 0) AS DistinctViewers, v.LastViewed,
           datesub('day', v.LastViewed, (SELECT as_of FROM report_time)) AS DaysSinceLastView
    FROM reps LEFT JOIN v ON reps.ReportId = v.ReportId
)
SELECT WorkspaceId, WorkspaceName, ReportId, ReportName, DatasetId, ViewCount, DistinctViewers, LastViewed, DaysSinceLastView,
       CASE WHEN DaysSinceLastView IS NULL THEN 'Never viewed'
            WHEN DaysSinceLastView <= 30 THEN 'Viewed last 30 days'
            WHEN DaysSinceLastView <= 90 THEN 'Not viewed 31-90 days'
            ELSE 'Not viewed 90+ days' END AS UsageStatus
FROM j
