WITH RECURSIVE users AS (
    SELECT DISTINCT device_imei_hash, sender_msisdn FROM silver_transactions
    WHERE device_imei_hash <> '0000000000000000'),
links AS (
    SELECT sender_msisdn AS msisdn, receiver_msisdn AS other, true AS is_mirror
    FROM mirrored_transfers
    WHERE sender_msisdn <> receiver_msisdn
    UNION
    SELECT a.sender_msisdn, b.sender_msisdn, false
    FROM users a JOIN users b USING (device_imei_hash)
    WHERE a.sender_msisdn <> b.sender_msisdn),
reached (origin, msisdn) AS (
    SELECT msisdn, msisdn FROM links GROUP BY msisdn HAVING msisdn < min(other)
    UNION
    SELECT origin, other FROM reached JOIN links USING (msisdn) WHERE origin < other)
SELECT msisdn, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    msisdn IN (SELECT msisdn FROM links WHERE is_mirror) AS has_mirror
FROM (SELECT msisdn, min(origin) AS group_id FROM reached GROUP BY ALL)
