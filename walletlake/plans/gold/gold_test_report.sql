WITH identifiers (table_name, column_name, cells) AS (
    SELECT 'dim_customer', 'customer_key', list(customer_key::VARCHAR) FROM dim_customer
    UNION ALL SELECT 'dim_agent', 'agent_key', list(agent_key::VARCHAR) FROM dim_agent
    UNION ALL SELECT 'dim_agent', 'agent_id', list(agent_id) FROM dim_agent
    UNION ALL SELECT 'dim_operator', 'operator_key', list(operator_key::VARCHAR) FROM dim_operator
    UNION ALL SELECT 'dim_operator', 'operator_code', list(operator_code) FROM dim_operator
    UNION ALL SELECT 'dim_date', 'full_date', list(full_date::VARCHAR) FROM dim_date
    UNION ALL
    SELECT 'fact_transaction', 'transaction_id', list(transaction_id) FROM fact_transaction),
fact_tests AS (
    SELECT 'transaction_date', 'not_null', count(*) - count(transaction_date) FROM fact_transaction
    UNION ALL
    SELECT 'transaction_date', 'relationships', count(transaction_date)
    FROM fact_transaction ANTI JOIN dim_date ON full_date = transaction_date
    UNION ALL
    SELECT 'customer_key', 'relationships', count(customer_key)
    FROM fact_transaction ANTI JOIN dim_customer USING (customer_key)
    UNION ALL
    SELECT 'agent_key', 'relationships', count(agent_key)
    FROM fact_transaction ANTI JOIN dim_agent USING (agent_key)
    UNION ALL
    SELECT 'operator_key', 'relationships', count(operator_key)
    FROM fact_transaction ANTI JOIN dim_operator USING (operator_key)
    UNION ALL
    SELECT '*', 'composite_unique', count(*)
    FROM (
        SELECT 1 FROM fact_transaction
        GROUP BY transaction_date, customer_key, agent_key, operator_key, transaction_id
        HAVING count(*) > 1))
SELECT *, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT table_name, column_name, 'not_null' AS test_kind,
        coalesce(len(cells) - list_count(cells), 0) AS failures
    FROM identifiers
    UNION ALL
    SELECT table_name, column_name, 'unique',
        coalesce(len(list_filter(map_values(list_histogram(cells)), lambda n: n > 1)), 0)
    FROM identifiers
    UNION ALL SELECT 'fact_transaction', * FROM fact_tests)
