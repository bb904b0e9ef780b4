SELECT transaction_date, customer_key, agent_key, operator_key, count(*) AS transactions,
    min(transaction_id) AS first_transaction_id, max(transaction_id) AS last_transaction_id
FROM fact_transaction
GROUP BY ALL
HAVING count(*) > 1
