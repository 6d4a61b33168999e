-- The sixteen audit measures per (Workload, ArtifactKind); dc counts null as one value.
WITH ev AS (
    SELECT *, TRY_CAST(CreationTime AS TIMESTAMP) AS ts
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ArtifactId DESC NULLS LAST, ArtifactKind DESC NULLS LAST, CapacityId DESC NULLS LAST, CapacityName DESC NULLS LAST, ClientIP DESC NULLS LAST, CreationTime DESC NULLS LAST, DatasetId DESC NULLS LAST, DatasetName DESC NULLS LAST, IsSuccess DESC NULLS LAST, RefreshType DESC NULLS LAST, UserId DESC NULLS LAST, Workload DESC NULLS LAST, WorkspaceId DESC NULLS LAST) = 1
), report_time AS (
    SELECT date_trunc('day', max(TRY_CAST(CreationTime AS TIMESTAMP))) + INTERVAL 1 DAY AS as_of
    FROM activity_events
), m AS (
    SELECT Workload, ArtifactKind,
           count(*) AS total_activities,
           count(DISTINCT UserId) + max(CASE WHEN UserId IS NULL THEN 1 ELSE 0 END) AS unique_users,
           count(DISTINCT WorkspaceId) + max(CASE WHEN WorkspaceId IS NULL THEN 1 ELSE 0 END) AS distinct_workspaces,
           count(DISTINCT ArtifactId) + max(CASE WHEN ArtifactId IS NULL THEN 1 ELSE 0 END) AS distinct_artifacts,
           count(*) FILTER (WHERE IsSuccess) AS successful,
           count(*) FILTER (WHERE IsSuccess IS NOT TRUE) AS failed,
           count(*) FILTER (WHERE coalesce(strpos(lower(Activity), 'refresh') > 0, false)
                               OR RefreshType IS NOT NULL) AS refresh_activities,
           count(*) FILTER (WHERE ts >= (SELECT as_of FROM report_time) - INTERVAL 1 DAY) AS last_24h,
           count(*) FILTER (WHERE ts >= (SELECT as_of FROM report_time) - INTERVAL 7 DAY) AS last_7d,
           count(*) FILTER (WHERE ts >= (SELECT as_of FROM report_time) - INTERVAL 30 DAY) AS last_30d,
           max(ts) AS last_activity_time,
           count(DISTINCT ClientIP) + max(CASE WHEN ClientIP IS NULL THEN 1 ELSE 0 END) AS unique_client_ips,
           count(*) FILTER (WHERE DatasetId IS NOT NULL OR DatasetName IS NOT NULL) AS dataset_activities,
           count(*) FILTER (WHERE CapacityId IS NOT NULL OR CapacityName IS NOT NULL) AS capacity_activities
    FROM ev
    GROUP BY Workload, ArtifactKind
)
SELECT Workload, ArtifactKind, total_activities, CAST(unique_users AS BIGINT) AS unique_users,
       CAST(distinct_workspaces AS BIGINT) AS distinct_workspaces,
       CAST(distinct_artifacts AS BIGINT) AS distinct_artifacts, successful, failed,
       successful / total_activities AS success_rate, refresh_activities, last_24h, last_7d, last_30d,
       total_activities / unique_users AS avg_per_user, last_activity_time,
       CAST(unique_client_ips AS BIGINT) AS unique_client_ips, dataset_activities, capacity_activities
FROM m
