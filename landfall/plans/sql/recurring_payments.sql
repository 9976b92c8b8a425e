-- Unbroken series of at least 3 months in which a customer paid a merchant (cleaned name).
WITH paid AS (
    SELECT customer_id,
           upper(trim(merchant_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS merchant,
           date_trunc('month', transaction_dttm) AS month,
           COUNT(*) AS transactions,
           SUM(amount) AS amount
    FROM staged_transactions
    WHERE merchant_name IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT *,
           date_diff('month', DATE '2000-01-01', CAST(month AS DATE))
               - ROW_NUMBER() OVER (PARTITION BY customer_id, merchant ORDER BY month) AS series
    FROM paid
)
SELECT customer_id,
       merchant,
       CAST(MIN(month) AS DATE) AS first_month,
       CAST(MAX(month) AS DATE) AS last_month,
       COUNT(*) AS months,
       CAST(SUM(transactions) AS BIGINT) AS transactions,
       SUM(amount) AS total_amount
FROM numbered
GROUP BY customer_id, merchant, series
HAVING COUNT(*) >= 3
