-- Keyed dataset-to-source edges per snapshot date over every scan.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), d AS (
    SELECT source_file, ws_pos, SnapshotDate, ws.id AS WorkspaceId, ws.name AS WorkspaceName, unnest(ws.datasets) AS d,
           unnest(generate_series(0, len(ws.datasets) - 1)) AS ds_pos
    FROM entries WHERE ws IS NOT NULL
), u AS (
    SELECT *, d.id AS DatasetId, d.name AS DatasetName, unnest(d.datasourceUsages) AS u,
           unnest(generate_series(0, len(d.datasourceUsages) - 1)) AS u_pos
    FROM d WHERE d.id IS NOT NULL AND d.id <> ''
)
SELECT WorkspaceId, WorkspaceName, DatasetId, DatasetName, u.datasourceInstanceId AS DatasourceInstanceId,
       concat_ws('|', coalesce(CAST(DatasetId AS VARCHAR), ''), coalesce(CAST(u.datasourceInstanceId AS VARCHAR), '')) AS DatasetDatasourceUsageKey, SnapshotDate
FROM u WHERE u.datasourceInstanceId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY DatasetId, u.datasourceInstanceId, SnapshotDate
                           ORDER BY source_file DESC, ws_pos DESC, ds_pos DESC, u_pos DESC) = 1
