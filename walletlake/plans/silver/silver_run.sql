SELECT *, input_rows - silver_rows - quarantine_rows AS superseded_rows
FROM (
    SELECT 'transactions' AS dataset, count(*) AS input_rows,
        (SELECT count(*) FROM silver_transactions) AS silver_rows,
        (SELECT count(*) FROM quarantine_transactions) AS quarantine_rows
    FROM wallet_transactions
    UNION ALL
    SELECT 'customers', count(*), (SELECT count(*) FROM silver_customers),
        (SELECT count(*) FROM quarantine_customers)
    FROM wallet_customers
    UNION ALL
    SELECT 'agents', count(*), count(DISTINCT agent_id), count(*) - count(agent_id)
    FROM wallet_agents
    UNION ALL
    SELECT 'operators', count(*), count(DISTINCT operator_code), count(*) - count(operator_code)
    FROM wallet_operators
    UNION ALL
    SELECT 'fx_rates', count(*), (SELECT count(*) FROM silver_fx_rates), 0 FROM fx_rates)
