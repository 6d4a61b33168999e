-- Connectivity status of each source per snapshot.
WITH gw AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateways) AS s)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
), c AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_checks) AS s)
    QUALIFY row_number() OVER (PARTITION BY datasourceId, SnapshotDate ORDER BY source_file DESC) = 1
), x AS (
    SELECT *, error IS NULL AND statusCode < 400 AS passed,
           list_filter(list_transform(error."pbi.error".details, lambda d: d.message), lambda m: m IS NOT NULL) AS msgs
    FROM c
)
SELECT x.datasourceId AS DatasourceId, x.gatewayId AS GatewayId, gw.name AS GatewayName, x.statusCode AS StatusCode,
       CASE WHEN passed THEN 'success' ELSE coalesce(error.code, 'failed') END AS Status,
       CASE WHEN passed THEN '0' ELSE error."pbi.error".code END AS InnerCode,
       CASE WHEN passed THEN ['success'] ELSE list_concat(coalesce(msgs, []), ['cannot connect']) END AS Messages,
       x.SnapshotDate
FROM x LEFT JOIN gw ON gw.id = x.gatewayId
