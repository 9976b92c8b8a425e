-- Example analysis step: transactions and spend per customer city and spending category.
-- A customer id with several rows contributes its greatest city once; unknown customers
-- are grouped under a null city.
SELECT c.city,
       t.category,
       count(*) AS transactions,
       sum(t.amount) AS total_amount
FROM IDENTIFIER(:transactions) AS t
LEFT JOIN (
    SELECT customer_id, max(city) AS city
    FROM IDENTIFIER(:customers)
    GROUP BY customer_id
) AS c
  ON t.customer_id = c.customer_id
GROUP BY c.city, t.category
