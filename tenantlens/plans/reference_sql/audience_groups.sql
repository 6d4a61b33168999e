-- Security groups of the newest export; with no configured list every group is an audience.
WITH groups AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_groups) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_groups) AS s)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file) = 1
)
SELECT id AS GroupId, displayName AS GroupDisplayName, true AS is_audience FROM groups WHERE securityEnabled
