-- The four customer checks with run date 2025-12-31, in raise order.
WITH per_id AS (
    SELECT customer_id,
           COUNT(*) AS n,
           COUNT(*) FILTER (WHERE customer_id IS NULL OR first_name IS NULL
                              OR last_name IS NULL OR date_of_birth IS NULL
                              OR postcode IS NULL OR valid_from_dttm IS NULL
                              OR valid_to_dttm IS NULL) AS missing,
           COUNT(*) FILTER (WHERE valid_from_dttm >= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS future_from,
           COUNT(*) FILTER (WHERE date_of_birth > DATE '2025-12-31') AS future_birth
    FROM staged_customers
    GROUP BY customer_id
), counts AS (
    SELECT CAST(COALESCE(SUM(missing), 0) AS BIGINT) AS missing_required,
           CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_ids,
           CAST(COALESCE(SUM(future_from), 0) AS BIGINT) AS future_valid_from,
           CAST(COALESCE(SUM(future_birth), 0) AS BIGINT) AS future_birth_date
    FROM per_id
), report AS (
    SELECT 1 AS position, 'missing_required' AS "check", missing_required AS failures,
           'missing required fields' AS text FROM counts
    UNION ALL SELECT 2, 'duplicate_ids', duplicate_ids, 'duplicate customer_ids' FROM counts
    UNION ALL SELECT 3, 'future_valid_from', future_valid_from,
           'rows have future valid_from dates' FROM counts
    UNION ALL SELECT 4, 'future_birth_date', future_birth_date,
           'rows have invalid future date_of_birth values' FROM counts
)
SELECT CAST(position AS INTEGER) AS position, "check", failures, failures = 0 AS passed,
       CASE WHEN failures > 0 THEN 'Validation failed: ' || failures || ' ' || text END AS message
FROM report
