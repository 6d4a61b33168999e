-- Current capacities with admin and user counts.
SELECT id AS CapacityId, displayName AS CapacityName, sku AS Sku, state AS State, region AS Region,
       capacityUserAccessRight AS CapacityUserAccessRight, CAST(coalesce(len(admins), 0) AS BIGINT) AS AdminCount,
       CAST(coalesce(len(users), 0) AS BIGINT) AS UserCount, SnapshotDate
FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM capacities) AS s)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
