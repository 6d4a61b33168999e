-- Every refresh row whose run id occurs in two or more rows.
SELECT id, source_file, status, occurrences FROM (
    SELECT id, source_file, status, count(*) OVER (PARTITION BY id) AS occurrences FROM dataset_refreshes WHERE id IS NOT NULL
) WHERE occurrences > 1
