-- The ten latest load runs of the ledger, newest first.
SELECT batch_id, source_file, started_at, finished_at, rows_extracted, rows_staged, rows_rejected, status
FROM load_batches
ORDER BY batch_id DESC
LIMIT 10
