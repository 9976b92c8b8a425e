-- The first of twenty equal-count buckets by lifetime value.
SELECT customer_id, lifetime_value
FROM (
    SELECT customer_id,
           lifetime_value,
           NTILE(20) OVER (ORDER BY lifetime_value DESC, customer_id) AS ventile
    FROM (
        SELECT customer_id, SUM(amount) AS lifetime_value
        FROM staged_transactions
        GROUP BY customer_id
    ) AS ltv
) AS ranked
WHERE ventile = 1
