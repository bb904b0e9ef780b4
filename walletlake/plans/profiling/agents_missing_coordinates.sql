SELECT agent_id, agent_name, city, latitude, longitude,
    100 * count(*) OVER () / (SELECT count(*) FROM wallet_agents) AS missing_pct
FROM wallet_agents
WHERE latitude IS NULL OR longitude IS NULL
