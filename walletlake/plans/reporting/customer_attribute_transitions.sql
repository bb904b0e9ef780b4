WITH spells AS (
    SELECT customer_id, valid_from, attribute, value
    FROM dim_customer
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (kyc_level, customer_status, region))
    WINDOW history AS (PARTITION BY customer_id, attribute ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR value IS DISTINCT FROM lag(value) OVER history)
SELECT valid_from::DATE AS change_date, attribute, old_value, value AS new_value,
    count(*) AS customers, avg(epoch(valid_from - since) / 86400) AS mean_days_held
FROM (
    SELECT *, lag(value) OVER history AS old_value, lag(valid_from) OVER history AS since
    FROM spells
    WINDOW history AS (PARTITION BY customer_id, attribute ORDER BY valid_from))
WHERE since IS NOT NULL
GROUP BY ALL
