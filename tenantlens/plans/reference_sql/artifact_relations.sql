-- Dependency edges of current notebooks.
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
), x AS (SELECT ws.id AS WorkspaceId, unnest(ws.Notebook) AS a FROM cur),
r AS (SELECT WorkspaceId, a.id AS ArtifactId, unnest(a.relations) AS r FROM x WHERE a IS NOT NULL)
SELECT WorkspaceId, ArtifactId, r.dependentOnArtifactId AS DependentOnArtifactId, r.relationType AS RelationType,
       r.workspaceId AS RelatedWorkspaceId FROM r
