-- Runs whose error JSON holds an object member named culprit at any depth.
WITH j AS (
    SELECT id, source_file, dataset_id, serviceExceptionJson AS t FROM dataset_refreshes
    WHERE json_valid(serviceExceptionJson)
)
SELECT j.id, j.source_file, max(j.dataset_id) AS dataset_id
FROM j, json_tree(j.t) AS jt
WHERE jt.key = 'culprit' AND jt.parent IS NOT NULL
GROUP BY j.id, j.source_file
