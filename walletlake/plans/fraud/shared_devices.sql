SELECT device_imei_hash, count(DISTINCT sender_msisdn) AS wallets, count(*) AS transactions,
    count(*) FILTER (sender_msisdn <> previous) AS switches,
    min(initiated_at) AS first_seen, max(initiated_at) AS last_seen
FROM (
    SELECT *, lag(sender_msisdn) OVER (
        PARTITION BY device_imei_hash ORDER BY initiated_at, transaction_id) AS previous
    FROM silver_transactions
    WHERE device_imei_hash <> '0000000000000000'
        AND sender_msisdn IS NOT NULL AND initiated_at IS NOT NULL)
GROUP BY device_imei_hash
HAVING wallets > 1
