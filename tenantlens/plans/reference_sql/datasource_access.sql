-- Distinct access grants on gateway data sources per snapshot.
SELECT DISTINCT gatewayId AS GatewayId, datasourceId AS DatasourceId, id AS UserId, displayName AS DisplayName,
       emailAddress AS EmailAddress, principalType AS PrincipalType, gatewayUserAccessRight AS AccessRight, SnapshotDate
FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_users) AS s)
