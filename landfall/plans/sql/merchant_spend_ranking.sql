-- The 100 merchants (cleaned names) with the largest total spend.
SELECT merchant, total_amount, transactions, customers, rank
FROM (
    SELECT merchant,
           total_amount,
           transactions,
           customers,
           CAST(ROW_NUMBER() OVER (ORDER BY total_amount DESC, merchant) AS BIGINT) AS rank
    FROM (
        SELECT upper(trim(merchant_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS merchant,
               SUM(amount) AS total_amount,
               CAST(COUNT(*) AS BIGINT) AS transactions,
               CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers
        FROM staged_transactions
        WHERE merchant_name IS NOT NULL
        GROUP BY 1
    ) AS merchants
) AS ranked
WHERE rank <= 100
