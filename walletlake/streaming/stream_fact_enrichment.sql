SELECT transaction_id, initiated_at, amount, customer_id, kyc_level, customer_status,
    city AS agent_city, operator_name
FROM fact_transaction
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_agent USING (agent_key)
LEFT JOIN dim_operator USING (operator_key)
