-- Subscribed SKUs of the newest export with unit counts.
SELECT skuId AS SkuId, skuPartNumber AS SkuPartNumber, capabilityStatus AS CapabilityStatus, consumedUnits AS ConsumedUnits,
       prepaidUnits.enabled AS EnabledUnits, prepaidUnits.suspended AS SuspendedUnits, prepaidUnits.warning AS WarningUnits
FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s)))
QUALIFY row_number() OVER (PARTITION BY skuId ORDER BY source_file) = 1
