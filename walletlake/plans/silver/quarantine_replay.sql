SELECT transaction_id, agent_id, delivery_date AS held_on, agent_known_on,
    CASE WHEN agent_known_on IS NULL THEN 'ORPHAN'
        WHEN len(_rejection_reasons) = 0 THEN 'RELEASED' ELSE 'REJECTED' END AS outcome,
    CASE WHEN outcome = 'RELEASED' THEN (agent_known_on - held_on)::INTEGER END AS days_held
FROM judged_transactions
LEFT JOIN (SELECT agent_id, min(delivery_date) AS agent_known_on FROM wallet_agents GROUP BY ALL)
    USING (agent_id)
WHERE place = 1 AND transaction_id IS NOT NULL AND agent_id IS NOT NULL
    AND (agent_known_on IS NULL OR agent_known_on > delivery_date)
