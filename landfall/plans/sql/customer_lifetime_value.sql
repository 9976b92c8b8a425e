-- Lifetime value and transaction count per customer id that has transactions.
SELECT customer_id,
       SUM(amount) AS lifetime_value,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM staged_transactions
GROUP BY customer_id
