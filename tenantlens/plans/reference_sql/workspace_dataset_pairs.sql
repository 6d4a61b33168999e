-- Distinct (workspace, dataset) pairs seen in any scan.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), x AS (SELECT ws.id AS WorkspaceId, unnest(ws.datasets).id AS DatasetId FROM entries WHERE ws IS NOT NULL)
SELECT DISTINCT WorkspaceId, DatasetId FROM x WHERE WorkspaceId IS NOT NULL AND DatasetId IS NOT NULL AND DatasetId <> ''
