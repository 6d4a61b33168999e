-- Current semantic models with owners, flags, label, endorsement and child counts.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), cur AS (
    SELECT * FROM entries WHERE ws IS NOT NULL AND ws.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws.id ORDER BY SnapshotDate DESC, source_file DESC, ws_pos DESC) = 1
), ds AS (
    SELECT ws.id AS WorkspaceId, ws.name AS WorkspaceName, ws.type AS WorkspaceType, SnapshotDate,
           unnest(ws.datasets) AS d
    FROM cur
), dsx AS (
    SELECT *, d.id AS DatasetId, d.name AS DatasetName FROM ds WHERE d.id IS NOT NULL AND d.id <> ''
)
SELECT WorkspaceId, WorkspaceName, WorkspaceType, DatasetId, DatasetName, d.configuredBy AS ConfiguredBy,
       d.configuredById AS ConfiguredById, d.modifiedBy AS ModifiedBy, TRY_CAST(d.createdDate AS TIMESTAMP) AS CreatedDate,
       TRY_CAST(d.modifiedDateTime AS TIMESTAMP) AS ModifiedDateTime, d.targetStorageMode AS TargetStorageMode,
       d.contentProviderType AS ContentProviderType, d.isRefreshable AS IsRefreshable,
       d.isEffectiveIdentityRequired AS IsEffectiveIdentityRequired,
       d.isEffectiveIdentityRolesRequired AS IsEffectiveIdentityRolesRequired,
       d.sensitivityLabel.labelId AS SensitivityLabelId, d.endorsementDetails.endorsement AS Endorsement,
       CAST(coalesce(len(d.tables), 0) AS BIGINT) AS TableCount, CAST(coalesce(len(d.roles), 0) AS BIGINT) AS RoleCount,
       CAST(coalesce(len(d.datasourceUsages), 0) AS BIGINT) AS DatasourceUsageCount
FROM dsx
