SELECT anomaly, record_id,
    row_number() OVER (PARTITION BY anomaly ORDER BY record_id)::INTEGER AS example_rank,
    count(*) AS row_count
FROM (
    SELECT 'duplicate_transaction' AS anomaly, transaction_id AS record_id
    FROM duplicate_transaction_rows
    UNION ALL
    SELECT 'negative_amount', transaction_id FROM typed_transactions WHERE amount < 0
    UNION ALL
    SELECT 'orphan_agent', transaction_id
    FROM wallet_transactions SEMI JOIN profile_orphan_agents USING (agent_id)
    UNION ALL
    SELECT 'bad_birth_date', customer_id FROM wallet_customers
    WHERE birth_date IS NOT NULL AND coalesce(year(read_date(birth_date)), 0) < 1920
    UNION ALL
    SELECT 'missing_coordinates', agent_id FROM agents_missing_coordinates)
WHERE record_id IS NOT NULL
GROUP BY anomaly, record_id
QUALIFY example_rank <= 10
