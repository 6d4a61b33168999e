-- Success/failure/unknown counts per (Activity, Operation), per Activity, and in total.
WITH ev AS (
    SELECT * FROM activity_events
    QUALIFY row_number() OVER (PARTITION BY Id ORDER BY source_file DESC, Activity DESC NULLS LAST, IsSuccess DESC NULLS LAST, Operation DESC NULLS LAST) = 1
)
SELECT CASE grouping(Activity, Operation) WHEN 0 THEN 'detail' WHEN 1 THEN 'activity' ELSE 'total' END AS level,
       Activity, Operation,
       count(*) FILTER (WHERE IsSuccess) AS success_count,
       count(*) FILTER (WHERE NOT IsSuccess) AS failure_count,
       count(*) FILTER (WHERE IsSuccess IS NULL) AS unknown_count,
       count(*) AS total_count
FROM ev GROUP BY ROLLUP (Activity, Operation)
