-- Refreshes under way on each capacity in each hour. The peak is sought at every instant at which one starts or an hour begins.
WITH files AS (
    SELECT *, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans)
), entries AS (
    SELECT source_file, SnapshotDate, unnest(workspaces) AS ws, unnest(generate_series(0, len(workspaces) - 1)) AS ws_pos FROM files
), cur AS (
    SELECT ws.id AS workspace_id, ws.capacityId AS CapacityId FROM entries WHERE ws.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ws.id ORDER BY SnapshotDate DESC, source_file DESC, ws_pos DESC) = 1
), runs AS (
    SELECT workspace_id, CAST(TRY_CAST(startTime AS TIMESTAMPTZ) AS TIMESTAMP) AS s, CAST(TRY_CAST(endTime AS TIMESTAMPTZ) AS TIMESTAMP) AS e
    FROM (SELECT DISTINCT id, workspace_id, startTime, endTime FROM dataset_refreshes)
), parts AS (
    SELECT CapacityId, s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
    FROM runs LEFT JOIN cur USING (workspace_id) WHERE e > s
), peaks AS (
    SELECT a.CapacityId, a.h, a.at, count(*) AS n
    FROM (SELECT DISTINCT CapacityId, h, greatest(s, h) AS at FROM parts) AS a
    JOIN parts AS b ON a.CapacityId IS NOT DISTINCT FROM b.CapacityId AND a.h = b.h AND b.s <= a.at AND b.e > a.at
    GROUP BY ALL
), peak AS (SELECT CapacityId, h, max(n) AS n FROM peaks GROUP BY ALL)
SELECT p.CapacityId, p.h AS HourStart, count(*) AS Runs, count(*) FILTER (s >= p.h) AS StartedRuns, any_value(k.n) AS PeakRuns,
       sum(epoch_us(least(e, p.h + INTERVAL 1 HOUR)) - epoch_us(greatest(s, p.h))) / 1e6 AS RunSeconds
FROM parts AS p JOIN peak AS k ON p.CapacityId IS NOT DISTINCT FROM k.CapacityId AND p.h = k.h
GROUP BY p.CapacityId, p.h
