-- Total and failed events by workspace, artifact kind and artifact with subtotals.
WITH ev AS (
    SELECT * FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, ArtifactKind DESC NULLS LAST, ArtifactName DESC NULLS LAST, IsSuccess DESC NULLS LAST, WorkSpaceName DESC NULLS LAST) = 1
)
SELECT CAST(CASE grouping(WorkSpaceName, ArtifactKind, ArtifactName)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS grouping_level,
       WorkSpaceName, ArtifactKind, ArtifactName,
       count(*) AS total_events,
       count(*) FILTER (WHERE IsSuccess IS NOT TRUE) AS failed_events
FROM ev GROUP BY ROLLUP (WorkSpaceName, ArtifactKind, ArtifactName)
