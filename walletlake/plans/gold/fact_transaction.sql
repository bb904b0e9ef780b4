SELECT initiated_at::DATE AS transaction_date, customer_key,
    (SELECT agent_key FROM dim_agent a WHERE a.agent_id = t.agent_id) AS agent_key,
    (SELECT operator_key FROM dim_operator o WHERE o.operator_code = t.operator_code) AS operator_key,
    transaction_id, transaction_type, channel, amount, fees, currency, transaction_status,
    initiated_at, completed_at
FROM silver_transactions t
LEFT JOIN dim_customer ON msisdn = sender_msisdn
    AND valid_from <= initiated_at AND initiated_at < coalesce(valid_to, 'infinity')
