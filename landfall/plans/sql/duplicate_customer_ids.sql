-- Customer ids on two or more rows, with the count of distinct whole rows.
SELECT customer_id,
       CAST(SUM(copies) AS BIGINT) AS rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_rows
FROM (
    SELECT customer_id, first_name, last_name, email, date_of_birth, phone, city,
           postcode, valid_from_dttm, valid_to_dttm, COUNT(*) AS copies
    FROM staged_customers
    GROUP BY ALL
) AS whole_rows
GROUP BY customer_id
HAVING SUM(copies) > 1
