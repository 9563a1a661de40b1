-- Every payment with its three-day slice; the outer slices take what lies beyond the bounds.
SELECT CAST(least(19, greatest(0, coalesce((transaction_date - DATE '2024-01-01') // 3, 0)))
            AS INTEGER) AS slice_no,
       transaction_id, amount, transaction_date
FROM customer_transactions
