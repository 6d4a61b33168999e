-- Scan usages linked to the same file's instance and the gateway's current source.
WITH dsrc AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_datasources) AS s)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
), files AS (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s)),
e AS (SELECT source_file, SnapshotDate, unnest(workspaces) AS ws FROM files),
d AS (SELECT source_file, SnapshotDate, ws.name AS WorkspaceName, unnest(ws.datasets) AS d FROM e WHERE ws IS NOT NULL),
u AS (SELECT source_file, SnapshotDate, WorkspaceName, d.id AS DatasetId, d.name AS DatasetName,
             unnest(d.datasourceUsages).datasourceInstanceId AS DatasourceInstanceId
      FROM d WHERE d.id IS NOT NULL AND d.id <> ''),
i AS (SELECT source_file, unnest(datasourceInstances) AS i FROM files),
ii AS (SELECT source_file, i.datasourceId AS DatasourceInstanceId, i.datasourceType AS DatasourceType, i.gatewayId AS GatewayId,
              CASE WHEN json_type(CASE WHEN json_valid(i.connectionDetails) THEN i.connectionDetails END) = 'OBJECT' THEN i.connectionDetails END AS obj
       FROM i WHERE i.datasourceId IS NOT NULL AND i.datasourceId <> ''),
impact AS (
    SELECT DISTINCT u.WorkspaceName, u.DatasetId, u.DatasetName, u.DatasourceInstanceId, ii.DatasourceType, ii.GatewayId,
           json_extract_string(ii.obj, '$.server') AS Server, json_extract_string(ii.obj, '$.database') AS Database,
           json_extract_string(ii.obj, '$.url') AS Url, json_extract_string(ii.obj, '$.path') AS Path,
           coalesce(g.name, g.datasourceName) AS GatewayDatasourceName, g.datasourceType AS GatewayDatasourceType,
           g.credentialType AS CredentialType, g.connectionDetails AS GatewayConnectionDetails, u.SnapshotDate
    FROM u LEFT JOIN ii ON ii.source_file = u.source_file AND ii.DatasourceInstanceId = u.DatasourceInstanceId
    LEFT JOIN dsrc AS g ON g.id = u.DatasourceInstanceId
)
SELECT * FROM impact
