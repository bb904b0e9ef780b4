SELECT 'customer_snapshot' AS table_name, count(*) AS row_count,
    count(DISTINCT customer_id) AS business_keys, NULL::BIGINT AS largest_key
FROM customer_snapshot
UNION ALL
SELECT 'dim_customer', count(*), count(DISTINCT customer_id), max(customer_key) FROM dim_customer
UNION ALL
SELECT 'dim_agent', count(*), count(DISTINCT agent_id), max(agent_key) FROM dim_agent
UNION ALL
SELECT 'dim_operator', count(*), count(DISTINCT operator_code), max(operator_key) FROM dim_operator
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT full_date), NULL FROM dim_date
UNION ALL
SELECT 'fact_transaction', count(*), count(DISTINCT transaction_id), NULL FROM fact_transaction
