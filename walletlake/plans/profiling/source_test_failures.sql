WITH counts AS (
    SELECT dataset, column_name, dataset || '.' || column_name AS field, value, count(*) AS row_count
    FROM raw_cells
    GROUP BY ALL),
links (field, parent) AS (VALUES
    ('transactions.agent_id', 'agents.agent_id'),
    ('transactions.sender_msisdn', 'customers.msisdn'),
    ('transactions.operator_code', 'operators.operator_code'),
    ('agents.operator_code', 'operators.operator_code'))
SELECT dataset, column_name, if(value IS NULL, 'not_null', 'unique') AS test_kind,
    value AS failing_value, row_count
FROM counts
WHERE (value IS NULL OR row_count > 1) AND field IN (
    'transactions.transaction_id', 'customers.customer_id', 'agents.agent_id',
    'operators.operator_code')
UNION ALL
SELECT dataset, column_name, 'relationships', value, row_count
FROM counts c
JOIN links USING (field)
WHERE value IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM counts p WHERE p.field = parent AND p.value = c.value)
