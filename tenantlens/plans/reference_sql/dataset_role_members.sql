-- Members of row-level security roles of current models.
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
), r AS (SELECT WorkspaceId, DatasetId, DatasetName, unnest(d.roles) AS r FROM dsx),
m AS (SELECT WorkspaceId, DatasetId, DatasetName, r.name AS RoleName, unnest(r.members) AS m FROM r)
SELECT WorkspaceId, DatasetId, DatasetName, RoleName, m.memberId AS MemberId, m.memberName AS MemberName,
       m.memberType AS MemberType, m.identityProvider AS IdentityProvider FROM m
