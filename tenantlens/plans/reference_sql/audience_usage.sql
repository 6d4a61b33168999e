-- Audience-group members with licences and audit activity.
WITH ev AS (
    SELECT Id, UserId, WorkSpaceName, ArtifactName, TRY_CAST(CreationTime AS TIMESTAMP) AS ts
    FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, ArtifactName DESC NULLS LAST, CreationTime DESC NULLS LAST, UserId DESC NULLS LAST, WorkSpaceName DESC NULLS LAST) = 1
), report_time AS (
    SELECT date_trunc('day', max(TRY_CAST(CreationTime AS TIMESTAMP))) + INTERVAL 1 DAY AS as_of FROM activity_events
), summary AS (
    SELECT UserId, min(ts) AS FirstActivityDate, max(ts) AS LastActivityDate, count(*) AS ActivityCount,
           count(DISTINCT WorkSpaceName) AS DistinctWorkspaces, count(DISTINCT ArtifactName) AS DistinctArtifacts,
           datesub('day', max(ts), (SELECT as_of FROM report_time)) AS DaysSinceLastActivity
    FROM ev WHERE UserId IS NOT NULL AND ts <= (SELECT as_of FROM report_time)
    GROUP BY UserId
), users AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_users) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_users) AS s)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file) = 1
), skus AS (
    SELECT skuId, skuPartNumber FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM subscribed_skus) AS s)))
    QUALIFY row_number() OVER (PARTITION BY skuId ORDER BY source_file) = 1
), user_skus AS (
    SELECT u.id, l.SkuId FROM users AS u
    LEFT JOIN (SELECT DISTINCT id, unnest(assignedLicenses).skuId AS SkuId FROM users) AS l ON l.id = u.id
    WHERE l.id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM (SELECT id, unnest(assignedLicenses) AS a FROM users) AS z WHERE z.id = u.id)
), members AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s)))
    QUALIFY row_number() OVER (PARTITION BY groupId, memberId ORDER BY groupDisplayName DESC NULLS LAST, isPowerBIAudienceGroup DESC NULLS LAST, displayName DESC NULLS LAST, userPrincipalName DESC NULLS LAST, mail DESC NULLS LAST, accountEnabled DESC NULLS LAST, userType DESC NULLS LAST) = 1
), lic AS (
    SELECT DISTINCT id, unnest(assignedLicenses).skuId AS SkuId FROM users
), au AS (
    SELECT m.groupId AS GroupId, m.groupDisplayName AS GroupDisplayName, m.isPowerBIAudienceGroup AS IsPowerBIAudienceGroup,
           m.memberId AS MemberObjectId, m.displayName AS DisplayName, m.userPrincipalName AS UserPrincipalName,
           m.mail AS Mail, m.accountEnabled AS AccountEnabled, m.userType AS UserType,
           s.LastActivityDate, coalesce(s.ActivityCount, 0) AS ActivityCount, s.FirstActivityDate,
           coalesce(s.DistinctWorkspaces, 0) AS DistinctWorkspaces, coalesce(s.DistinctArtifacts, 0) AS DistinctArtifacts,
           s.DaysSinceLastActivity, CASE WHEN s.DaysSinceLastActivity IS NULL THEN 'Never active'
            WHEN s.DaysSinceLastActivity <= 30 THEN 'Active last 30 days'
            WHEN s.DaysSinceLastActivity <= 90 THEN 'Inactive 31-90 days'
            ELSE 'Inactive 90+ days' END AS ActivityStatus, l.SkuId, k.skuPartNumber AS SkuPartNumber,
           coalesce(k.skuPartNumber, 'Unlicensed') AS LicenseName, coalesce(strpos(upper(k.skuPartNumber), 'POWER_BI') > 0 OR strpos(upper(k.skuPartNumber), 'PBI') > 0 OR strpos(upper(k.skuPartNumber), 'FABRIC') > 0, false) AS HasPowerBILicense,
           coalesce(s.ActivityCount, 0) > 0 AS HasUsedPowerBI
    FROM members AS m
    LEFT JOIN (SELECT * FROM lic WHERE SkuId IS NOT NULL) AS l ON l.id = m.memberId
    LEFT JOIN skus AS k ON k.skuId = l.SkuId
    LEFT JOIN summary AS s ON s.UserId = m.userPrincipalName
    WHERE coalesce(m.isPowerBIAudienceGroup, true)
)
SELECT * FROM au
