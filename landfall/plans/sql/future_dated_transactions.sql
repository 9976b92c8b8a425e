-- Transactions at or after midnight UTC starting the day after the run date 2025-12-31.
SELECT transaction_id, customer_id, transaction_dttm, amount,
       transaction_type, merchant_name, category, balance_after
FROM staged_transactions
WHERE transaction_dttm >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
