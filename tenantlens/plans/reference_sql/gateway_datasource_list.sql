-- Current gateway data sources.
WITH dsrc AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateway_datasources) AS s)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
)
SELECT id AS DatasourceId, gatewayId AS GatewayId, datasourceName AS DatasourceName, datasourceType AS DatasourceType,
       credentialType AS CredentialType, connectionDetails AS ConnectionDetails, SnapshotDate FROM dsrc
