-- Successful exports of artifacts that carried a sensitivity label in the scan before them, or else in the first one after.
WITH entries AS (
    SELECT TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS d, unnest(workspaces) AS ws
    FROM (SELECT *, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM catalog_scans)
), listings AS (
    SELECT d, a.id AS id, a.sensitivityLabel.labelId AS label FROM (SELECT d, unnest(ws.reports) AS a FROM entries)
    UNION ALL
    SELECT d, a.id, a.sensitivityLabel.labelId FROM (SELECT d, unnest(ws.datasets) AS a FROM entries)
), exports AS (
    SELECT DISTINCT Id, TRY_CAST(CreationTime AS TIMESTAMP) AS EventTime, UserId, ClientIP, Operation, ArtifactId FROM activity_events
    WHERE IsSuccess AND Operation IN ('ExportReport', 'ExportArtifact', 'AnalyzeInExcel') AND ArtifactId <> ''
), dated AS (
    SELECT e.*, coalesce((SELECT max(d) FROM listings AS l WHERE l.id = e.ArtifactId AND l.d <= CAST(e.EventTime AS DATE)),
                         (SELECT min(d) FROM listings AS l WHERE l.id = e.ArtifactId)) AS LabelDate
    FROM exports AS e WHERE EventTime IS NOT NULL
)
SELECT DISTINCT e.Id, EventTime, UserId, ClientIP, Operation, ArtifactId, label AS SensitivityLabelId, LabelDate
FROM dated AS e JOIN listings AS l ON l.id = ArtifactId AND l.d = LabelDate WHERE label IS NOT NULL
