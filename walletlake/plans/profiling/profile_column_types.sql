WITH headers AS (
    SELECT 'transactions' AS dataset, list(column_name) AS header FROM (DESCRIBE wallet_transactions)
    UNION ALL SELECT 'customers', list(column_name) FROM (DESCRIBE wallet_customers)
    UNION ALL SELECT 'agents', list(column_name) FROM (DESCRIBE wallet_agents)
    UNION ALL SELECT 'operators', list(column_name) FROM (DESCRIBE wallet_operators)
    UNION ALL SELECT 'fx_rates', list(column_name) FROM (DESCRIBE fx_rates)),
positions AS (
    SELECT dataset, unnest(header) AS column_name,
        generate_subscripts(header, 1)::INTEGER AS column_position
    FROM headers)
SELECT p.dataset, p.column_name, column_position, count(c.dataset) AS row_count,
    count(value) AS filled_values,
    count(read_number(value)) AS number_values,
    count(read_time(value)) AS time_values,
    CASE WHEN filled_values = 0 THEN 'empty'
        WHEN bool_and(regexp_full_match(strip_space(value), '[+-]?\d+')) THEN 'integer'
        WHEN number_values = filled_values THEN 'number' ELSE 'text' END AS inferred_type
FROM positions p
LEFT JOIN raw_cells c ON c.dataset = p.dataset AND c.column_name = p.column_name
WHERE p.column_name <> 'delivery_date'
GROUP BY p.dataset, p.column_name, column_position
