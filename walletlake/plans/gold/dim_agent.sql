SELECT row_number() OVER (ORDER BY agent_id) AS agent_key, * FROM silver_agents
