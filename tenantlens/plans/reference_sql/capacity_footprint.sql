-- Current workspaces and their datasets per current capacity.
WITH files AS (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans) AS s)),
entries AS (SELECT source_file, SnapshotDate, unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos FROM files),
cur AS (
    SELECT * FROM entries WHERE ws IS NOT NULL AND ws.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws.id ORDER BY SnapshotDate DESC, source_file DESC, ws_pos DESC) = 1
), caps AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM capacities) AS s)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
), ws AS (SELECT ws.capacityId AS CapacityId, ws.datasets AS datasets FROM cur),
ds AS (SELECT CapacityId, unnest(datasets) AS d FROM ws)
SELECT c.id AS CapacityId, c.displayName AS CapacityName, c.sku AS Sku, c.state AS State,
       (SELECT count(*) FROM ws WHERE ws.CapacityId = c.id) AS workspace_count,
       (SELECT count(*) FROM ds WHERE ds.CapacityId = c.id AND d.id IS NOT NULL AND d.id <> '') AS dataset_count
FROM caps AS c
