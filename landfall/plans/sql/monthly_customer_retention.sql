-- Customers per UTC calendar month with activity: all active ones, those never active
-- before, those active the month before, the other returning ones, and those active the
-- month before but not this month.
WITH active AS (
    SELECT DISTINCT customer_id,
           CAST(date_trunc('month', timezone('UTC', transaction_dttm)) AS DATE) AS month_date
    FROM staged_transactions
),
months AS (
    SELECT DISTINCT month_date FROM active
),
classified AS (
    SELECT a.month_date,
           NOT EXISTS (SELECT 1 FROM active e
                       WHERE e.customer_id IS NOT DISTINCT FROM a.customer_id
                         AND e.month_date < a.month_date) AS is_new,
           EXISTS (SELECT 1 FROM active p
                   WHERE p.customer_id IS NOT DISTINCT FROM a.customer_id
                     AND p.month_date = CAST(a.month_date - INTERVAL 1 MONTH AS DATE)) AS was_active
    FROM active a
),
churn AS (
    SELECT m.month_date, COUNT(*) AS churned
    FROM months m
    JOIN active p ON p.month_date = CAST(m.month_date - INTERVAL 1 MONTH AS DATE)
    WHERE NOT EXISTS (SELECT 1 FROM active c
                      WHERE c.customer_id IS NOT DISTINCT FROM p.customer_id
                        AND c.month_date = m.month_date)
    GROUP BY m.month_date
)
SELECT k.month_date,
       CAST(COUNT(*) AS BIGINT) AS active_customers,
       CAST(COUNT(*) FILTER (WHERE is_new) AS BIGINT) AS new_customers,
       CAST(COUNT(*) FILTER (WHERE was_active) AS BIGINT) AS retained_customers,
       CAST(COUNT(*) FILTER (WHERE NOT is_new AND NOT was_active) AS BIGINT) AS returning_customers,
       CAST(COALESCE(MAX(ch.churned), 0) AS BIGINT) AS churned_customers
FROM classified k
LEFT JOIN churn ch ON ch.month_date = k.month_date
GROUP BY k.month_date
