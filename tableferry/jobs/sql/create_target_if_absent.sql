-- The columns of the new, empty payments table and of the untouched profiles table.
SELECT *, CASE table_name WHEN 'profiles' THEN (SELECT count(*) FROM replica_profiles) ELSE 0 END
              AS table_rows
FROM (VALUES
    ('payments', 'customer_id', 1, 'bigint', false),
    ('payments', 'transaction_id', 2, 'bigint', false),
    ('payments', 'amount', 3, 'decimal(12,2)', false),
    ('payments', 'region', 4, 'string', false),
    ('payments', 'transaction_date', 5, 'date', true),
    ('profiles', 'customer_id', 1, 'bigint', false),
    ('profiles', 'name', 2, 'string', false),
    ('profiles', 'email', 3, 'string', false),
    ('profiles', 'region', 4, 'string', false),
    ('profiles', 'created_date', 5, 'date', false)
) AS listed(table_name, column_name, ordinal, data_type, is_partition)
