-- Users of the newest directory export.
WITH users AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_users) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_users) AS s)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file) = 1
), skus AS (
    SELECT skuId, skuPartNumber FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s)))
    QUALIFY row_number() OVER (PARTITION BY skuId ORDER BY source_file) = 1
), user_skus AS (
    SELECT u.id, l.SkuId FROM users AS u
    LEFT JOIN (SELECT DISTINCT id, unnest(assignedLicenses).skuId AS SkuId FROM users) AS l ON l.id = u.id
    WHERE l.id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM (SELECT id, unnest(assignedLicenses) AS a FROM users) AS z WHERE z.id = u.id)
)
SELECT id AS UserObjectId, displayName AS DisplayName, userPrincipalName AS UserPrincipalName, mail AS Mail,
       accountEnabled AS AccountEnabled, userType AS UserType,
       CAST(coalesce(len(assignedLicenses), 0) AS BIGINT) AS AssignedLicenseCount FROM users
