-- Rank by lifetime value (descending, then id) and the NTILE(20) bucket of each id.
SELECT customer_id,
       lifetime_value,
       CAST(ROW_NUMBER() OVER (ORDER BY lifetime_value DESC, customer_id) AS BIGINT) AS rank,
       CAST(NTILE(20) OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS ventile
FROM (
    SELECT customer_id, SUM(amount) AS lifetime_value
    FROM staged_transactions
    GROUP BY customer_id
) AS ltv
