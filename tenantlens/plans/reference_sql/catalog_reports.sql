-- Current reports with dataset, type, format, app, stamps, owners, label and endorsement.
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
), r AS (SELECT ws.id AS WorkspaceId, ws.name AS WorkspaceName, unnest(ws.reports) AS a FROM cur)
SELECT WorkspaceId, WorkspaceName, a.id AS ReportId, a.name AS ReportName, a.datasetId AS DatasetId, a.reportType AS ReportType,
       a.format AS Format, a.appId AS AppId, TRY_CAST(a.createdDateTime AS TIMESTAMP) AS CreatedDateTime,
       TRY_CAST(a.modifiedDateTime AS TIMESTAMP) AS ModifiedDateTime, a.createdBy AS CreatedBy, a.createdById AS CreatedById,
       a.modifiedBy AS ModifiedBy, a.modifiedById AS ModifiedById, a.sensitivityLabel.labelId AS SensitivityLabelId,
       a.endorsementDetails.endorsement AS Endorsement
FROM r WHERE a IS NOT NULL
