-- Files and records of every feed and day since its first, and days of silence.
WITH feeds AS (
    SELECT 'activity_events' AS Feed, source_file FROM activity_events
    UNION ALL
    SELECT 'catalog_scans' AS Feed, source_file FROM catalog_scans
    UNION ALL
    SELECT 'directory_users' AS Feed, source_file FROM directory_users
    UNION ALL
    SELECT 'subscribed_skus' AS Feed, source_file FROM subscribed_skus
    UNION ALL
    SELECT 'directory_groups' AS Feed, source_file FROM directory_groups
    UNION ALL
    SELECT 'group_members' AS Feed, source_file FROM group_members
    UNION ALL
    SELECT 'dataset_refreshes' AS Feed, source_file FROM dataset_refreshes
    UNION ALL
    SELECT 'capacities' AS Feed, source_file FROM capacities
    UNION ALL
    SELECT 'gateways' AS Feed, source_file FROM gateways
    UNION ALL
    SELECT 'gateway_datasources' AS Feed, source_file FROM gateway_datasources
    UNION ALL
    SELECT 'gateway_checks' AS Feed, source_file FROM gateway_checks
    UNION ALL
    SELECT 'gateway_users' AS Feed, source_file FROM gateway_users
    UNION ALL
    SELECT 'workspace_users' AS Feed, source_file FROM workspace_users
    UNION ALL
    SELECT 'setting_documents' AS Feed, source_file FROM setting_documents
    UNION ALL
    SELECT 'capacity_metrics' AS Feed, source_file FROM capacity_metrics
), landed AS (
    SELECT Feed, source_file, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS d
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM feeds)
), counts AS (
    SELECT Feed, d, count(DISTINCT source_file) AS f, count(*) AS n FROM landed GROUP BY Feed, d
), days AS (
    SELECT Feed, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM counts), INTERVAL 1 DAY)) AS DATE) AS d
    FROM counts WHERE d IS NOT NULL GROUP BY Feed
)
SELECT days.Feed, days.d AS SnapshotDate, coalesce(c.f, 0) AS Files, coalesce(c.n, 0) AS Records,
       date_diff('day', (SELECT max(o.d) FROM counts AS o WHERE o.Feed = days.Feed AND o.d <= days.d), days.d) AS SilentDays
FROM days LEFT JOIN counts AS c ON c.Feed = days.Feed AND c.d = days.d
UNION ALL
SELECT Feed, NULL, f, n, NULL FROM counts WHERE d IS NULL
