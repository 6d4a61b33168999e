-- File name and snapshot date parts of each distinct landed path.
WITH f AS (
    SELECT DISTINCT source_file FROM (
        SELECT source_file FROM activity_events UNION ALL SELECT source_file FROM catalog_scans
        UNION ALL SELECT source_file FROM dataset_refreshes)
), d AS (SELECT s.source_file, TRY_CAST(concat_ws('-', p.y, p.m, p.d) AS DATE) AS snapshot_date
         FROM (SELECT source_file, regexp_extract(source_file, '(?:yyyy=)?(\d{4})/(?:mm=)?(\d{2})/(?:dd=)?(\d{2})/[^/]*$', ['y', 'm', 'd']) AS p FROM f) AS s)
SELECT source_file, regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
       CAST(year(snapshot_date) AS INTEGER) AS year, CAST(month(snapshot_date) AS INTEGER) AS month,
       CAST(day(snapshot_date) AS INTEGER) AS day, snapshot_date FROM d
