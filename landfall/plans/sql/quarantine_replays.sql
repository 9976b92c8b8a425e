-- Rejects appended more than once to the log.
SELECT "table", error, file_path, raw_row,
       CAST(COUNT(*) AS BIGINT) AS copies,
       MIN(ingestion_ts) AS first_ts,
       MAX(ingestion_ts) AS last_ts
FROM quarantine_log
GROUP BY "table", error, file_path, raw_row
HAVING COUNT(*) >= 2
