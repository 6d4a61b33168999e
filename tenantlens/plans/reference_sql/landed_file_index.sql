-- Landed files of all feeds with feed, name, snapshot date and row count.
WITH f AS (
    SELECT source_file, count(*) AS row_count FROM (
        SELECT source_file FROM activity_events
        UNION ALL SELECT source_file FROM catalog_scans
        UNION ALL SELECT source_file FROM directory_users
        UNION ALL SELECT source_file FROM subscribed_skus
        UNION ALL SELECT source_file FROM directory_groups
        UNION ALL SELECT source_file FROM group_members
        UNION ALL SELECT source_file FROM dataset_refreshes
        UNION ALL SELECT source_file FROM capacities
        UNION ALL SELECT source_file FROM gateways
        UNION ALL SELECT source_file FROM gateway_datasources
        UNION ALL SELECT source_file FROM gateway_checks
        UNION ALL SELECT source_file FROM gateway_users) GROUP BY source_file
), p AS (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p,
                regexp_extract(source_file, '^(?:(.*)/)?(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/([^/]*)$', ['feed', 'y']) AS q
         FROM f)
SELECT source_file, CASE WHEN q.y <> '' THEN q.feed END AS feed, regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
       TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate, row_count
FROM p
WHERE NOT starts_with(regexp_extract(source_file, '([^/]*)$', 1), '.') AND NOT starts_with(regexp_extract(source_file, '([^/]*)$', 1), '_')
