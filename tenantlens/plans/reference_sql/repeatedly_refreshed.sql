-- Datasets refreshed through more than one distinct request.
SELECT dataset_id, count(DISTINCT requestId) AS request_count FROM dataset_refreshes GROUP BY dataset_id
HAVING count(DISTINCT requestId) > 1
