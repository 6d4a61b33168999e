-- The 20 most recent runs by start time, then id.
WITH r AS (
    SELECT id, startTime, status, dataset_name FROM dataset_refreshes
    QUALIFY row_number() OVER (PARTITION BY id, startTime ORDER BY source_file DESC, status DESC NULLS LAST, dataset_name DESC NULLS LAST) = 1
)
SELECT id, TRY_CAST(startTime AS TIMESTAMP) AS StartTimeUtc, status, dataset_name FROM r
WHERE TRY_CAST(startTime AS TIMESTAMP) IS NOT NULL
ORDER BY StartTimeUtc DESC, id DESC LIMIT 20
