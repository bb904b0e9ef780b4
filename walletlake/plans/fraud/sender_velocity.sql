SELECT sender_msisdn, count(instant) AS timed_rows,
    if(timed_rows < 2, 0, max(in_window)) AS max_in_window, max_in_window >= 25 AS is_suspicious
FROM (
    SELECT *, count(instant) OVER (
        PARTITION BY sender_msisdn ORDER BY instant
        RANGE BETWEEN CURRENT ROW AND INTERVAL 10 MINUTE FOLLOWING) AS in_window
    FROM (SELECT sender_msisdn, read_time(initiated_at) AS instant FROM wallet_transactions))
WHERE sender_msisdn IS NOT NULL
GROUP BY sender_msisdn
