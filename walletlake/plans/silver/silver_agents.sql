SELECT * EXCLUDE (delivery_date)
FROM (
    SELECT * REPLACE (
        read_number(latitude) AS latitude,
        read_number(longitude) AS longitude,
        read_date(onboarding_date) AS onboarding_date)
    FROM wallet_agents
    WHERE agent_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY agent_id
    ORDER BY onboarding_date DESC NULLS LAST, delivery_date DESC, agent_name, operator_code,
        country_code, region, city, latitude, longitude, agent_status, commission_tier) = 1
