-- Distinct event Ids per UTC event date, as the registered partitioned table reports them.
WITH one AS (
    SELECT Id, CAST(TRY_CAST(CreationTime AS TIMESTAMP) AS DATE) AS event_date FROM activity_events
    WHERE TRY_CAST(CreationTime AS TIMESTAMP) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ActivityId DESC NULLS LAST, ArtifactId DESC NULLS LAST, ArtifactKind DESC NULLS LAST, ArtifactName DESC NULLS LAST, BillingType DESC NULLS LAST, CapacityId DESC NULLS LAST, CapacityName DESC NULLS LAST, ClientIP DESC NULLS LAST, CreationTime DESC NULLS LAST, DataConnectivityMode DESC NULLS LAST, DatasetId DESC NULLS LAST, DatasetName DESC NULLS LAST, IsSuccess DESC NULLS LAST, ItemId DESC NULLS LAST, ItemName DESC NULLS LAST, LastRefreshTime DESC NULLS LAST, ObjectId DESC NULLS LAST, Operation DESC NULLS LAST, OrganizationId DESC NULLS LAST, RecordType DESC NULLS LAST, RefreshEnforcementPolicy DESC NULLS LAST, RefreshType DESC NULLS LAST, RequestId DESC NULLS LAST, UserId DESC NULLS LAST, UserKey DESC NULLS LAST, UserType DESC NULLS LAST, WorkSpaceName DESC NULLS LAST, Workload DESC NULLS LAST, WorkspaceId DESC NULLS LAST) = 1
)
SELECT event_date, count(*) AS row_count FROM one GROUP BY event_date
