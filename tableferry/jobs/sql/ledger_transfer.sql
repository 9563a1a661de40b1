-- The home region's bookings whose date text sorts from 2024 on.
SELECT txn_id, customer_id, amount, txn_date
FROM ledger_entries
WHERE txn_date >= '2024-01-01' AND region = 'B'
