-- First and last transaction, count, total and active months per customer id.
SELECT customer_id,
       MIN(transaction_dttm) AS first_ts,
       MAX(transaction_dttm) AS last_ts,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       SUM(amount) AS total_amount,
       CAST(COUNT(DISTINCT CAST(date_trunc('month', timezone('UTC', transaction_dttm)) AS DATE)) AS BIGINT) AS active_months
FROM staged_transactions
GROUP BY customer_id
