-- The 31 reported columns with fixed types, one row per input row.
SELECT Id, CAST(RecordType AS BIGINT) AS RecordType, TRY_CAST(CreationTime AS TIMESTAMP) AS CreationTime,
       Operation, OrganizationId, CAST(UserType AS BIGINT) AS UserType, UserKey, Workload, UserId,
       ClientIP, Activity, ItemName, WorkSpaceName, DatasetName, CapacityId, CapacityName,
       WorkspaceId, ObjectId, DatasetId, DataConnectivityMode, ArtifactId, ArtifactName, IsSuccess,
       RequestId, ActivityId, RefreshType, TRY_CAST(LastRefreshTime AS TIMESTAMP) AS LastRefreshTime,
       ArtifactKind, CAST(RefreshEnforcementPolicy AS BIGINT) AS RefreshEnforcementPolicy, ItemId,
       CAST(BillingType AS BIGINT) AS BillingType
FROM activity_events
