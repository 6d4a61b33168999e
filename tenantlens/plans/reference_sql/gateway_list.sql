-- Current gateways with name, type and status.
WITH gw AS (
    SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM gateways) AS s)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY SnapshotDate DESC, source_file DESC) = 1
)
SELECT id AS GatewayId, name AS GatewayName, type AS GatewayType, status AS GatewayStatus, SnapshotDate FROM gw
