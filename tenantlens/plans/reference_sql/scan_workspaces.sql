-- One row per workspace entry per scan file with snapshot date and full-scan flag.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
)
SELECT source_file, CAST(ws_pos AS INTEGER) AS ws_pos, SnapshotDate, IsFullScan, ws.id AS WorkspaceId,
       ws.name AS WorkspaceName, ws.type AS WorkspaceType, ws.state AS State, ws.capacityId AS CapacityId
FROM entries WHERE ws IS NOT NULL
