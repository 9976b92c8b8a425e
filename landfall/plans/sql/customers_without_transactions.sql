-- Customer ids that no transaction carries.
SELECT customer_id,
       CAST(COUNT(*) AS BIGINT) AS customer_rows,
       MIN(valid_from_dttm) AS first_valid_from
FROM staged_customers
WHERE customer_id NOT IN (SELECT customer_id FROM staged_transactions)
GROUP BY customer_id
