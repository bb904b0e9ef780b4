SELECT transaction_id, sender_msisdn, initiated_at, agent_id,
    lag(transaction_id) OVER visits AS previous_transaction_id,
    lag(agent_id) OVER visits AS previous_agent_id,
    round(2 * 6371 * asin(sqrt(
        sin(radians(latitude - lag(latitude) OVER visits) / 2) ^ 2
        + cos(radians(latitude)) * cos(radians(lag(latitude) OVER visits))
            * sin(radians(longitude - lag(longitude) OVER visits) / 2) ^ 2)), 1) AS distance_km,
    (epoch_us(initiated_at) - epoch_us(lag(initiated_at) OVER visits)) / 1e6 AS seconds_apart
FROM silver_transactions
JOIN silver_agents USING (agent_id)
WHERE transaction_type IN ('DEPOSIT', 'WITHDRAWAL')
    AND sender_msisdn IS NOT NULL AND initiated_at IS NOT NULL
    AND abs(latitude) <= 90 AND abs(longitude) <= 180
WINDOW visits AS (PARTITION BY sender_msisdn ORDER BY initiated_at, transaction_id)
QUALIFY distance_km >= 50 AND 3600 * distance_km > 900 * seconds_apart
