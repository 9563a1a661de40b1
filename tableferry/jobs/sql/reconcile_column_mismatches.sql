-- The fields in which the latest version of a payment differs between source and replica.
WITH sides AS (
    SELECT transaction_id, customer_id, amount, transaction_date, region, status, updated_at,
           true AS is_source
    FROM customer_transactions WHERE region = 'REGION_B'
    UNION ALL
    SELECT *, false FROM replica_transactions
), latest AS (
    SELECT * FROM sides
    QUALIFY row_number() OVER (
        PARTITION BY is_source, transaction_id
        ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, amount DESC NULLS LAST,
                 transaction_date DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
), fields AS (
    SELECT transaction_id, is_source,
           unnest(['customer_id', 'amount', 'transaction_date', 'status']) AS column_name,
           unnest([CAST(customer_id AS VARCHAR), CAST(amount AS VARCHAR),
                   CAST(transaction_date AS VARCHAR), status]) AS shown
    FROM latest
)
SELECT transaction_id, column_name, ours.shown AS source_value, theirs.shown AS target_value
FROM fields AS ours JOIN fields AS theirs USING (transaction_id, column_name)
WHERE ours.is_source AND NOT theirs.is_source AND ours.shown IS DISTINCT FROM theirs.shown
