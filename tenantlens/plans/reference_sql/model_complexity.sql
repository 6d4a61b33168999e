-- Tables, columns, measures and dependent reports per current dataset.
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
), tbl AS (
    SELECT WorkspaceId, DatasetId, DatasetName, unnest(d.tables) AS t FROM dsx
),
tt AS (SELECT DISTINCT WorkspaceId, DatasetId, DatasetName, t.name, t.isHidden, t.storageMode, len(t.columns), len(t.measures), len(t.source) FROM tbl),
tc AS (SELECT WorkspaceId, DatasetId, count(*) AS n FROM tt GROUP BY ALL),
cc AS (SELECT WorkspaceId, DatasetId, sum(coalesce(len(t.columns), 0)) AS n FROM tbl GROUP BY ALL),
mc AS (SELECT WorkspaceId, DatasetId, sum(coalesce(len(t.measures), 0)) AS n FROM tbl GROUP BY ALL),
rc AS (SELECT a.datasetId AS DatasetId, count(*) AS n FROM (SELECT unnest(ws.reports) AS a FROM cur) WHERE a IS NOT NULL AND a.datasetId IS NOT NULL GROUP BY ALL)
SELECT x.WorkspaceId, x.DatasetId, x.DatasetName, CAST(coalesce(tc.n, 0) AS BIGINT) AS table_count,
       CAST(coalesce(cc.n, 0) AS BIGINT) AS column_count, CAST(coalesce(mc.n, 0) AS BIGINT) AS measure_count,
       CAST(coalesce(rc.n, 0) AS BIGINT) AS report_count
FROM dsx AS x
LEFT JOIN tc ON tc.WorkspaceId = x.WorkspaceId AND tc.DatasetId = x.DatasetId
LEFT JOIN cc ON cc.WorkspaceId = x.WorkspaceId AND cc.DatasetId = x.DatasetId
LEFT JOIN mc ON mc.WorkspaceId = x.WorkspaceId AND mc.DatasetId = x.DatasetId
LEFT JOIN rc ON rc.DatasetId = x.DatasetId
