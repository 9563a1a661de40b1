-- Payments counted by the set of slice conditions that they meet.
WITH tested AS (
    SELECT concat_ws(',',
        CASE WHEN transaction_date < DATE '2024-01-01' THEN '0' END,
        CASE WHEN transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-01' THEN '1' END,
        CASE WHEN transaction_date >= DATE '2024-02-01' AND region = 'REGION_B' THEN '2' END,
        CASE WHEN transaction_date >= DATE '2024-02-01' AND region <> 'REGION_B' THEN '3' END
    ) AS met
    FROM customer_transactions
)
SELECT coalesce(nullif(met, ''), 'none') AS matched_slices,
       CASE length(met) WHEN 0 THEN 'lost' WHEN 1 THEN 'once' ELSE 'repeated' END AS verdict,
       count(*) AS row_count, count(*) * length(replace(met, ',', '')) AS rows_delivered
FROM tested
GROUP BY met
