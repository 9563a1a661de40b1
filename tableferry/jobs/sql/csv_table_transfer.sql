-- The delivered columns of every payment, unchanged.
SELECT transaction_id, amount, transaction_date, updated_at, memo FROM customer_transactions
