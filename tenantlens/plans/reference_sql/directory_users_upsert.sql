-- Previous users merged with the newest export keyed by id.
WITH d AS (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS SnapshotDate FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_users) AS s)),
newest AS (SELECT max(SnapshotDate) AS n FROM d),
prev AS (SELECT max(SnapshotDate) AS p FROM d WHERE SnapshotDate < (SELECT n FROM newest)),
rows AS (
    SELECT DISTINCT id AS UserObjectId, userPrincipalName AS UserPrincipalName, mail AS Mail, accountEnabled AS AccountEnabled,
           userType AS UserType, CAST(coalesce(len(assignedLicenses), 0) AS BIGINT) AS AssignedLicenseCount, SnapshotDate
    FROM d WHERE id IS NOT NULL
)
SELECT * FROM rows WHERE SnapshotDate = (SELECT n FROM newest)
UNION ALL
SELECT * FROM rows WHERE SnapshotDate = (SELECT p FROM prev)
  AND UserObjectId NOT IN (SELECT UserObjectId FROM rows WHERE SnapshotDate = (SELECT n FROM newest))
