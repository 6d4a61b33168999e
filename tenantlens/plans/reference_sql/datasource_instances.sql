-- Current data-source instances with connection fields parsed.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), i AS (
    SELECT source_file, SnapshotDate, unnest(datasourceInstances) AS i,
           unnest(generate_series(0, len(datasourceInstances) - 1)) AS pos FROM files
), c AS (
    SELECT *, CASE WHEN json_type(CASE WHEN json_valid(i.connectionDetails) THEN i.connectionDetails END) = 'OBJECT'
                   THEN i.connectionDetails END AS obj
    FROM i WHERE i.datasourceId IS NOT NULL AND i.datasourceId <> ''
    QUALIFY row_number() OVER (PARTITION BY i.datasourceId ORDER BY SnapshotDate DESC, source_file DESC, pos DESC) = 1
)
SELECT i.datasourceId AS DatasourceInstanceId, i.datasourceType AS DatasourceType, i.gatewayId AS GatewayId,
       json_extract_string(obj, '$.server') AS Server, json_extract_string(obj, '$.database') AS Database,
       json_extract_string(obj, '$.url') AS Url, json_extract_string(obj, '$.path') AS Path,
       json_extract_string(obj, '$.extensionDataSourceKind') AS ExtensionDataSourceKind,
       json_extract_string(obj, '$.extensionDataSourcePath') AS ExtensionDataSourcePath,
       coalesce(CAST(json(obj) AS VARCHAR), '{}') AS ConnectionDetails, SnapshotDate
FROM c
