-- Staged transaction rows failing a gate check (run date 2025-12-31), with their flags.
SELECT transaction_id, customer_id, transaction_dttm, amount,
       missing_required, duplicate_id, future_dttm
FROM (
    SELECT t.transaction_id, t.customer_id, t.transaction_dttm, t.amount,
           (t.transaction_id IS NULL OR t.customer_id IS NULL OR t.transaction_dttm IS NULL
            OR t.amount IS NULL) AS missing_required,
           COALESCE(d.n > 1, false) AS duplicate_id,
           COALESCE(t.transaction_dttm >= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS future_dttm
    FROM staged_transactions AS t
    LEFT JOIN (SELECT transaction_id, COUNT(*) AS n FROM staged_transactions GROUP BY transaction_id) AS d
      ON t.transaction_id = d.transaction_id
) AS flagged
WHERE missing_required OR duplicate_id OR future_dttm
