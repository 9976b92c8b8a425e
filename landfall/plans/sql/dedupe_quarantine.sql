-- The log with replayed copies removed, keeping each reject's first time.
SELECT "table", error, file_path, raw_row, MIN(ingestion_ts) AS ingestion_ts
FROM quarantine_log
GROUP BY "table", error, file_path, raw_row
