-- Staged customer rows failing a gate check (run date 2025-12-31), with their flags.
SELECT customer_id, valid_from_dttm, date_of_birth,
       missing_required, duplicate_id, future_valid_from, future_birth_date
FROM (
    SELECT c.customer_id, c.valid_from_dttm, c.date_of_birth,
           (c.customer_id IS NULL OR c.first_name IS NULL OR c.last_name IS NULL
            OR c.date_of_birth IS NULL OR c.postcode IS NULL OR c.valid_from_dttm IS NULL
            OR c.valid_to_dttm IS NULL) AS missing_required,
           COALESCE(d.n > 1, false) AS duplicate_id,
           COALESCE(c.valid_from_dttm >= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS future_valid_from,
           COALESCE(c.date_of_birth > DATE '2025-12-31', false) AS future_birth_date
    FROM staged_customers AS c
    LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM staged_customers GROUP BY customer_id) AS d
      ON c.customer_id = d.customer_id
) AS flagged
WHERE missing_required OR duplicate_id OR future_valid_from OR future_birth_date
