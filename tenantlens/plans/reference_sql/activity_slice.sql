-- Distinct successful report/model events of the reporting workload in the last 30 days.
WITH report_time AS (
    SELECT date_trunc('day', max(TRY_CAST(CreationTime AS TIMESTAMP))) + INTERVAL 1 DAY AS as_of
    FROM activity_events
)
SELECT Id, TRY_CAST(CreationTime AS TIMESTAMP) AS CreationTime, Workload, WorkspaceId, Activity,
       UserId, IsSuccess, ArtifactKind, CapacityId
FROM activity_events
WHERE TRY_CAST(CreationTime AS TIMESTAMP) BETWEEN (SELECT as_of FROM report_time) - INTERVAL 30 DAY AND (SELECT as_of FROM report_time)
  AND Workload IN ('PowerBI') AND IsSuccess IN (true) AND ArtifactKind IN ('Report', 'Model')
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ArtifactKind DESC NULLS LAST, CapacityId DESC NULLS LAST, CreationTime DESC NULLS LAST, IsSuccess DESC NULLS LAST, UserId DESC NULLS LAST, Workload DESC NULLS LAST, WorkspaceId DESC NULLS LAST) = 1
