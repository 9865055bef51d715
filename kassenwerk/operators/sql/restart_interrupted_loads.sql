-- Files whose latest attempt (greatest started_at, then batch_id) did not succeed.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY source_file) AS attempts
  FROM load_batches
)
SELECT source_file, batch_id AS last_batch_id, status AS last_status, attempts, status = 'running' AS stuck
FROM ranked
WHERE rn = 1 AND status <> 'succeeded'
