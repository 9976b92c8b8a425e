-- Transaction ids on two or more rows, distinct whole rows, and the amount spread.
SELECT transaction_id,
       CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows,
       MAX(amount) - MIN(amount) AS amount_spread
FROM (
    SELECT transaction_id, customer_id, transaction_dttm, amount, transaction_type,
           merchant_name, category, balance_after, COUNT(*) AS copies
    FROM staged_transactions
    GROUP BY ALL
) AS whole_rows
GROUP BY transaction_id
HAVING SUM(copies) > 1
