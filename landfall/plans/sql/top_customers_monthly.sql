-- Per month, the first ceil(n / 20) customers by that month's spend.
SELECT month_date, customer_id, monthly_total, rank
FROM (
    SELECT month_date,
           customer_id,
           monthly_total,
           CAST(ROW_NUMBER() OVER (PARTITION BY month_date
                                   ORDER BY monthly_total DESC, customer_id) AS BIGINT) AS rank,
           COUNT(*) OVER (PARTITION BY month_date) AS n
    FROM (
        SELECT CAST(date_trunc('month', timezone('UTC', transaction_dttm)) AS DATE) AS month_date, customer_id, SUM(amount) AS monthly_total
        FROM staged_transactions
        GROUP BY 1, 2
    ) AS monthly
) AS ranked
WHERE rank <= CEIL(n / 20.0)
