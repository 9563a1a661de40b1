-- The settled payments, unchanged.
SELECT * FROM customer_transactions WHERE status = 'SETTLED'
