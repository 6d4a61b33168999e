-- The Datasets child table of the audit-event family: one row per event and element.
WITH e AS (
    SELECT Id, CASE WHEN len(Datasets) > 0 THEN Datasets ELSE [NULL] END AS arr,
           CASE WHEN len(Datasets) > 0 THEN generate_series(0, len(Datasets) - 1) ELSE [NULL] END AS pos
    FROM activity_events
), x AS (SELECT Id, unnest(arr) AS el, unnest(pos) AS p FROM e)
SELECT Id, CAST(p AS INTEGER) AS Datasets_pos, el.DatasetId AS Datasets_DatasetId, el.DatasetName AS Datasets_DatasetName FROM x
