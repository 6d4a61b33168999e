-- Current workspaces and artifact mix per state and type.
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
)
SELECT ws.state AS State, ws.type AS WorkspaceType, count(*) AS workspace_count,
       CAST(sum(coalesce(len(ws.reports), 0)) AS BIGINT) AS report_count, CAST(sum(coalesce(len(ws.datasets), 0)) AS BIGINT) AS dataset_count,
       CAST(sum(coalesce(len(ws.dashboards), 0)) AS BIGINT) AS dashboard_count, CAST(sum(coalesce(len(ws.dataflows), 0)) AS BIGINT) AS dataflow_count,
       CAST(sum(coalesce(len(ws.datamarts), 0)) AS BIGINT) AS datamart_count
FROM cur GROUP BY ALL
