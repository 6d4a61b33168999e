-- Direct and nested user members of each group with fewest-edge depth.
WITH RECURSIVE groups AS (
    SELECT * EXCLUDE (_snap) FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_groups) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM directory_groups) AS s)))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source_file) = 1
), edges AS (
    SELECT DISTINCT groupId AS src, memberId AS dst, coalesce(memberType = '#microsoft.graph.group', false) AS is_group
    FROM (SELECT * FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s) WHERE _snap = (SELECT max(_snap) FROM (SELECT s.* EXCLUDE (p), TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS _snap FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM group_members) AS s))) WHERE groupId IS NOT NULL AND memberId IS NOT NULL
), reach(root, node, is_group, depth) AS (
    SELECT src, dst, is_group, 1 FROM edges
    UNION
    SELECT r.root, e.dst, e.is_group, r.depth + 1 FROM reach AS r JOIN edges AS e ON e.src = r.node
    WHERE r.is_group AND r.depth < (SELECT count(*) FROM edges) + 1
      AND NOT EXISTS (SELECT 1 FROM reach AS v WHERE v.root = r.root AND v.node = e.dst AND v.depth <= r.depth)
)
SELECT r.root AS GroupId, g.displayName AS GroupDisplayName, g.isPowerBIAudienceGroup AS IsPowerBIAudienceGroup,
       r.node AS MemberObjectId, CAST(min(r.depth) AS INTEGER) AS depth
FROM reach AS r LEFT JOIN groups AS g ON g.id = r.root
WHERE NOT r.is_group GROUP BY ALL
