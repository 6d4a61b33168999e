-- Current datamarts, id else object id, name else display name.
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
), x AS (SELECT ws.id AS WorkspaceId, ws.name AS WorkspaceName, unnest(ws.datamarts) AS a FROM cur)
SELECT WorkspaceId, WorkspaceName, coalesce(a.id, a.objectId) AS DatamartId, coalesce(a.name, a.displayName) AS DatamartName,
       a.description AS Description, a.type AS DatamartType, a.configuredBy AS ConfiguredBy FROM x
