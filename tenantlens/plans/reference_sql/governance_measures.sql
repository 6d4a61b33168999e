-- The ten catalog governance measures, one row.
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
rep AS (SELECT a.id AS ReportId, a.sensitivityLabel.labelId AS label FROM (SELECT unnest(ws.reports) AS a FROM cur) WHERE a IS NOT NULL),
roles AS (SELECT DatasetId, unnest(d.roles) AS r FROM dsx)
SELECT (SELECT count(DISTINCT ws.id) FROM cur) AS catalog_workspaces,
       (SELECT count(DISTINCT ReportId) + max(CASE WHEN ReportId IS NULL THEN 1 ELSE 0 END) FROM rep) AS catalog_reports,
       (SELECT count(DISTINCT DatasetId) FROM dsx) AS catalog_datasets,
       (SELECT count(*) FROM (SELECT DISTINCT WorkspaceId, DatasetId, DatasetName, t.name, t.isHidden, t.storageMode,
                                     len(t.columns), len(t.measures), len(t.source) FROM tbl)) AS semantic_tables,
       (SELECT count(*) FROM (SELECT unnest(t.columns) FROM tbl)) AS columns,
       (SELECT count(*) FROM roles) AS rls_roles,
       (SELECT count(*) FROM (SELECT unnest(r.members) FROM roles)) AS rls_members,
       (SELECT count(DISTINCT DatasetId) FROM dsx WHERE coalesce(len(d.roles), 0) > 0) AS datasets_with_rls,
       (SELECT count(DISTINCT ReportId) + max(CASE WHEN ReportId IS NULL THEN 1 ELSE 0 END) FROM rep WHERE label IS NOT NULL) AS reports_with_label,
       (SELECT count(DISTINCT DatasetId) FROM dsx WHERE d.sensitivityLabel.labelId IS NOT NULL) AS datasets_with_label
