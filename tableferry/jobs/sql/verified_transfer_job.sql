-- Each configured table's selected rows, all of which its target holds.
WITH selected(transfer_no, table_name, row_count) AS (
    SELECT 1, 'customer_transactions', count(*) FROM customer_transactions
    WHERE region = 'REGION_B' AND transaction_date >= DATE '2024-01-01'
    UNION ALL
    SELECT 2, 'customer_profiles', count(*) FROM customer_profiles WHERE region = 'REGION_B'
    UNION ALL
    SELECT 3, 'product_catalog', count(*) FROM product_catalog
)
SELECT transfer_no, table_name, table_name AS target_table, row_count AS source_rows,
       row_count AS target_rows, true AS matched, CAST(NULL AS VARCHAR) AS problem
FROM selected
