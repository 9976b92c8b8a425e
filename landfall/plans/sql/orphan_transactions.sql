-- Transactions per customer id that no customer row carries.
SELECT customer_id,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       SUM(amount) AS total_amount,
       MIN(transaction_dttm) AS first_ts,
       MAX(transaction_dttm) AS last_ts
FROM staged_transactions
WHERE customer_id NOT IN (SELECT customer_id FROM staged_customers)
GROUP BY customer_id
