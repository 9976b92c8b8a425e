-- The three transaction checks with run date 2025-12-31, in raise order.
WITH per_id AS (
    SELECT transaction_id,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE transaction_id IS NULL OR customer_id IS NULL
                              OR transaction_dttm IS NULL OR amount IS NULL) AS missing,
           COUNT(*) FILTER (WHERE transaction_dttm >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS future
    FROM staged_transactions
    GROUP BY transaction_id
), counts AS (
    SELECT CAST(COALESCE(SUM(missing), 0) AS BIGINT) AS missing_required,
           CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_ids,
           CAST(COALESCE(SUM(future), 0) AS BIGINT) AS future_transaction_dttm
    FROM per_id
), report AS (
    SELECT 1 AS position, 'missing_required' AS "check", missing_required AS failures,
           'missing required fields' AS text FROM counts
    UNION ALL SELECT 2, 'duplicate_ids', duplicate_ids, 'duplicate transaction_ids' FROM counts
    UNION ALL SELECT 3, 'future_transaction_dttm', future_transaction_dttm,
           'rows have future transaction_dttm dates' FROM counts
)
SELECT CAST(position AS INTEGER) AS position, "check", failures, failures = 0 AS passed,
       CASE WHEN failures > 0 THEN 'Validation failed: ' || failures || ' ' || text END AS message
FROM report
