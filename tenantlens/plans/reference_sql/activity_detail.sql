-- Detail rows of every distinct dataset refresh event.
SELECT Id, TRY_CAST(CreationTime AS TIMESTAMP) AS CreationTime, UserId, Activity, Operation,
       WorkSpaceName, ItemName, ArtifactKind, IsSuccess, ClientIP, DatasetName, CapacityName,
       RefreshType, RequestId
FROM activity_events
WHERE Activity = 'RefreshDataset'
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, ArtifactKind DESC NULLS LAST, CapacityName DESC NULLS LAST, ClientIP DESC NULLS LAST, CreationTime DESC NULLS LAST, DatasetName DESC NULLS LAST, IsSuccess DESC NULLS LAST, ItemName DESC NULLS LAST, Operation DESC NULLS LAST, RefreshType DESC NULLS LAST, RequestId DESC NULLS LAST, UserId DESC NULLS LAST, WorkSpaceName DESC NULLS LAST) = 1
