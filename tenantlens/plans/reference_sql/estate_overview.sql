-- Row counts of the current catalog tables per item kind.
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
)
SELECT 'workspace' AS item_kind, (SELECT count(*) FROM cur) AS item_count
UNION ALL SELECT 'report', (SELECT count(*) FROM (SELECT unnest(ws.reports) AS a FROM cur) WHERE a IS NOT NULL)
UNION ALL SELECT 'dashboard', (SELECT count(*) FROM (SELECT unnest(ws.dashboards) AS a FROM cur))
UNION ALL SELECT 'dataflow', (SELECT count(*) FROM (SELECT unnest(ws.dataflows) AS a FROM cur))
UNION ALL SELECT 'datamart', (SELECT count(*) FROM (SELECT unnest(ws.datamarts) AS a FROM cur))
UNION ALL SELECT 'dataset', (SELECT count(*) FROM dsx)
UNION ALL SELECT 'table', (SELECT count(*) FROM (SELECT DISTINCT WorkspaceId, DatasetId, DatasetName, t.name, t.isHidden, t.storageMode,
                                                  len(t.columns), len(t.measures), len(t.source) FROM tbl))
UNION ALL SELECT 'column', (SELECT count(*) FROM (SELECT unnest(t.columns) FROM tbl))
UNION ALL SELECT 'measure', (SELECT count(*) FROM (SELECT unnest(t.measures) FROM tbl))
