WITH activity AS (
    SELECT agent_id, date_trunc('month', initiated_at)::DATE AS month_start, a.operator_code,
        region, count(*) AS transactions, count(DISTINCT sender_msisdn) AS wallets
    FROM silver_transactions
    JOIN silver_agents a USING (agent_id)
    WHERE transaction_status = 'SUCCESS' AND initiated_at IS NOT NULL
    GROUP BY ALL)
SELECT *, rank() OVER (peers ORDER BY transactions DESC)::INTEGER AS region_rank,
    transactions / sum(transactions) OVER peers AS region_share,
    coalesce((
        SELECT transactions FROM activity earlier
        WHERE earlier.agent_id = m.agent_id
            AND earlier.month_start + INTERVAL 1 MONTH = m.month_start), 0) AS previous_transactions
FROM activity m
WINDOW peers AS (PARTITION BY month_start, operator_code, region)
