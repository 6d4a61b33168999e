-- Event counts per value of each report dimension; Workload and Operation also split by success.
WITH ev AS (
    SELECT * FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ArtifactKind DESC NULLS LAST, ArtifactName DESC NULLS LAST, CapacityName DESC NULLS LAST, ClientIP DESC NULLS LAST, IsSuccess DESC NULLS LAST, Operation DESC NULLS LAST, UserId DESC NULLS LAST, UserType DESC NULLS LAST, WorkSpaceName DESC NULLS LAST, Workload DESC NULLS LAST) = 1
), cells AS (
    SELECT 'Activity' AS dimension, false AS by_success, Activity AS value, CAST(NULL AS BOOLEAN) AS is_success FROM ev
    UNION ALL SELECT 'Operation', false, Operation, NULL FROM ev
    UNION ALL SELECT 'WorkSpaceName', false, WorkSpaceName, NULL FROM ev
    UNION ALL SELECT 'ArtifactName', false, ArtifactName, NULL FROM ev
    UNION ALL SELECT 'ArtifactKind', false, ArtifactKind, NULL FROM ev
    UNION ALL SELECT 'CapacityName', false, CapacityName, NULL FROM ev
    UNION ALL SELECT 'UserId', false, UserId, NULL FROM ev
    UNION ALL SELECT 'UserType', false, CAST(UserType AS VARCHAR), NULL FROM ev
    UNION ALL SELECT 'ClientIP', false, ClientIP, NULL FROM ev
    UNION ALL SELECT 'Workload', true, Workload, IsSuccess FROM ev
    UNION ALL SELECT 'Operation', true, Operation, IsSuccess FROM ev
)
SELECT dimension, by_success, value, is_success, count(*) AS event_count
FROM cells GROUP BY ALL
