-- Objects added, removed or changed between successive scans of each workspace.
WITH entries AS (
    SELECT source_file, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS d, unnest(workspaces) AS ws, unnest(generate_series(1, len(workspaces))) AS pos
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans)
), versions AS (
    SELECT ws.id AS w, d, ws FROM entries WHERE ws.id IS NOT NULL AND d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws.id, d ORDER BY source_file DESC, pos DESC) = 1
), steps AS (SELECT w, d, lag(d) OVER (PARTITION BY w ORDER BY d) AS previous FROM versions), models AS (
    SELECT w, d, unnest(ws.datasets) AS a, unnest(generate_series(1, len(ws.datasets))) AS i FROM versions
), tables AS (
    SELECT w, d, a.id AS id, i, unnest(a.tables) AS t, unnest(generate_series(1, len(a.tables))) AS j FROM models WHERE a.id <> ''
), objects AS (
    SELECT w, d, 'report' AS kind, a.id AS id, NULL AS tab, NULL AS obj, a.name AS val, [i] AS place
    FROM (SELECT w, d, unnest(ws.reports) AS a, unnest(generate_series(1, len(ws.reports))) AS i FROM versions) WHERE a.id <> ''
    UNION ALL SELECT w, d, 'dataset', a.id, NULL, NULL, a.name, [i] FROM models WHERE a.id <> ''
    UNION ALL SELECT w, d, 'table', id, t.name, NULL, t.storageMode, [i, j] FROM tables WHERE t.name <> ''
    UNION ALL SELECT w, d, 'column', id, tab, o.name, o.dataType, [i, j, k]
    FROM (SELECT w, d, id, i, j, t.name AS tab, unnest(t.columns) AS o, unnest(generate_series(1, len(t.columns))) AS k FROM tables) WHERE tab <> '' AND o.name <> ''
    UNION ALL SELECT w, d, 'measure', id, tab, o.name, o.expression, [i, j, k]
    FROM (SELECT w, d, id, i, j, t.name AS tab, unnest(t.measures) AS o, unnest(generate_series(1, len(t.measures))) AS k FROM tables) WHERE tab <> '' AND o.name <> ''
), last AS (
    SELECT * FROM objects QUALIFY row_number() OVER (PARTITION BY w, d, kind, id, tab, obj ORDER BY place DESC) = 1
), after AS (SELECT w, d, previous, kind, id, tab, obj, val FROM last JOIN steps USING (w, d) WHERE previous IS NOT NULL), before AS (
    SELECT w, s.d, s.previous, kind, id, tab, obj, val FROM last AS l JOIN steps AS s USING (w) WHERE s.previous = l.d
)
SELECT coalesce(a.w, b.w) AS WorkspaceId, coalesce(a.d, b.d) AS SnapshotDate, coalesce(a.previous, b.previous) AS PreviousDate,
       coalesce(a.kind, b.kind) AS ObjectKind, coalesce(a.id, b.id) AS ArtifactId, coalesce(a.tab, b.tab) AS TableName, coalesce(a.obj, b.obj) AS ObjectName,
       CASE WHEN b.w IS NULL THEN 'added' WHEN a.w IS NULL THEN 'removed' ELSE 'changed' END AS Change, b.val AS ValueBefore, a.val AS ValueAfter
FROM after AS a FULL JOIN before AS b
  ON a.w = b.w AND a.d = b.d AND a.kind = b.kind AND a.id = b.id AND coalesce(a.tab, '') = coalesce(b.tab, '') AND coalesce(a.obj, '') = coalesce(b.obj, '')
WHERE a.w IS NULL OR b.w IS NULL OR a.val IS DISTINCT FROM b.val
