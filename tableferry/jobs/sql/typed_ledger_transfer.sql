-- Every booking with its typed amount and date, and the reason for which it is set aside, if any.
WITH typed AS (
    SELECT txn_id, customer_id,
           CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?[0-9]{1,10}(\.[0-9]{1,2})?')
                THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(12, 2)) END AS amount,
           CASE WHEN regexp_full_match(trim(txn_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND trim(txn_date, ' ') >= '0001'
                THEN TRY_CAST(trim(txn_date, ' ') AS DATE) END AS txn_date,
           region
    FROM ledger_entries
)
SELECT *,
       CASE WHEN txn_id IS NULL THEN 'missing_id'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN txn_date IS NULL THEN 'bad_date' END AS reject_reason
FROM typed
