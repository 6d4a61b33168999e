-- Row counts of the six curated gateway and capacity tables.
WITH g AS (SELECT DISTINCT id FROM gateways WHERE id IS NOT NULL),
d AS (SELECT DISTINCT id FROM gateway_datasources WHERE id IS NOT NULL),
det AS (
    SELECT DISTINCT id, gatewayId, SnapshotDate, unnest(json_keys(c)) AS k,
           json_extract(c, '$."' || unnest(json_keys(c)) || '"') AS v
    FROM (SELECT *, connectionDetails AS c FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_datasources) AS s))
    WHERE json_type(CASE WHEN json_valid(c) THEN c END) = 'OBJECT'
),
chk AS (SELECT DISTINCT datasourceId, SnapshotDate FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_checks) AS s)),
acc AS (SELECT DISTINCT gatewayId, datasourceId, id, displayName, emailAddress, principalType, gatewayUserAccessRight, SnapshotDate
        FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_users) AS s)),
cap AS (SELECT DISTINCT id FROM capacities WHERE id IS NOT NULL)
SELECT 'gateway_list' AS table_name, (SELECT count(*) FROM g) AS row_count
UNION ALL SELECT 'gateway_datasource_list', (SELECT count(*) FROM d)
UNION ALL SELECT 'datasource_details', (SELECT count(*) FROM det)
UNION ALL SELECT 'datasource_connectivity', (SELECT count(*) FROM chk)
UNION ALL SELECT 'datasource_access', (SELECT count(*) FROM acc)
UNION ALL SELECT 'capacity_list', (SELECT count(*) FROM cap)
