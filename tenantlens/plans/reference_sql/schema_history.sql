-- Dated history of model tables keyed by dataset, table and snapshot date.
WITH files AS (
    SELECT s.*, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s
), entries AS (
    SELECT source_file, SnapshotDate, source_file LIKE '%.fullscan.json' AS IsFullScan,
           unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos
    FROM files
), d AS (
    SELECT source_file, ws_pos, SnapshotDate, unnest(ws.datasets) AS d, unnest(generate_series(0, len(ws.datasets) - 1)) AS ds_pos
    FROM entries WHERE ws IS NOT NULL
), t AS (
    SELECT source_file, ws_pos, ds_pos, SnapshotDate, d.id AS DatasetId, unnest(d.tables) AS t,
           unnest(generate_series(0, len(d.tables) - 1)) AS t_pos
    FROM d WHERE d.id IS NOT NULL AND d.id <> ''
)
SELECT DatasetId || '-' || t.name || '-' || strftime(SnapshotDate, '%Y%m%d') AS HistoryKey, DatasetId, t.name AS TableName,
       SnapshotDate, CAST(coalesce(len(t.columns), 0) AS BIGINT) AS ColumnCount, CAST(coalesce(len(t.measures), 0) AS BIGINT) AS MeasureCount
FROM t
QUALIFY row_number() OVER (PARTITION BY DatasetId, t.name, SnapshotDate ORDER BY source_file DESC, ws_pos DESC, ds_pos DESC, t_pos DESC) = 1
