-- The settled payments, once for each slice condition that they meet.
WITH settled AS (
    SELECT transaction_id, amount, region FROM customer_transactions WHERE status = 'SETTLED'
)
SELECT 0 AS slice_no, * FROM settled WHERE region = 'REGION_A'
UNION ALL SELECT 1, * FROM settled WHERE region IN ('REGION_B', 'REGION_C')
UNION ALL SELECT 2, * FROM settled WHERE region IN ('REGION_C', 'REGION_D')
UNION ALL SELECT 3, * FROM settled WHERE region IS NULL
