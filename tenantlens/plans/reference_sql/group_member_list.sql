-- Distinct direct memberships of the newest export.
WITH members AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s)))
    QUALIFY row_number() OVER (PARTITION BY groupId, memberId ORDER BY groupDisplayName DESC NULLS LAST, isPowerBIAudienceGroup DESC NULLS LAST, displayName DESC NULLS LAST, userPrincipalName DESC NULLS LAST, mail DESC NULLS LAST, accountEnabled DESC NULLS LAST, userType DESC NULLS LAST) = 1
)
SELECT groupId AS GroupId, groupDisplayName AS GroupDisplayName, isPowerBIAudienceGroup AS IsPowerBIAudienceGroup,
       memberId AS MemberObjectId, displayName AS DisplayName, userPrincipalName AS UserPrincipalName, mail AS Mail,
       accountEnabled AS AccountEnabled, userType AS UserType FROM members
