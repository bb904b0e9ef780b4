SELECT agent_id, count(*) AS row_count,
    100 * count(*) / (SELECT count(agent_id) FROM wallet_transactions) AS pct_of_agent_rows,
    min(initiated_at) AS first_seen, max(initiated_at) AS last_seen
FROM typed_transactions
ANTI JOIN wallet_agents USING (agent_id)
WHERE agent_id IS NOT NULL
GROUP BY agent_id
