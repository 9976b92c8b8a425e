-- Bank-wide volume per UTC calendar month.
SELECT CAST(date_trunc('month', timezone('UTC', transaction_dttm)) AS DATE) AS month_date,
       CAST(COUNT(*) AS BIGINT) AS transactions,
       SUM(amount) AS total_amount,
       AVG(amount) AS avg_amount,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers
FROM staged_transactions
GROUP BY 1
