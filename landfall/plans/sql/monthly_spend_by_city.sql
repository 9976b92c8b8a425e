-- Monthly spend per customer city over every exact-id transaction/customer pair.
SELECT CAST(date_trunc('month', timezone('UTC', t.transaction_dttm)) AS DATE) AS month_date,
       trim(c.city, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS city,
       CAST(COUNT(*) AS BIGINT) AS pairs,
       SUM(t.amount) AS total_amount
FROM staged_transactions AS t
LEFT JOIN staged_customers AS c ON t.customer_id = c.customer_id
GROUP BY 1, 2
