-- Daily reject counts per table and file.
SELECT "table",
       file_path,
       CAST(timezone('UTC', ingestion_ts) AS DATE) AS day,
       CAST(COUNT(*) AS BIGINT) AS rejects,
       CAST(COUNT(DISTINCT raw_row) AS BIGINT) AS distinct_rows,
       CAST(COUNT(DISTINCT error) AS BIGINT) AS errors
FROM quarantine_log
GROUP BY 1, 2, 3
