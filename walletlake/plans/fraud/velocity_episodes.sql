WITH episodes AS (
    SELECT sender_msisdn, min(burst_start) AS started_at, max(burst_start) AS last_start,
        max(burst_size) AS peak_in_window
    FROM (
        SELECT *, count(*) FILTER (burst_start > previous + INTERVAL 10 MINUTE)
            OVER (PARTITION BY sender_msisdn ORDER BY burst_start) AS episode
        FROM (
            SELECT *,
                lag(burst_start) OVER (PARTITION BY sender_msisdn ORDER BY burst_start) AS previous
            FROM velocity_bursts))
    GROUP BY sender_msisdn, episode)
SELECT sender_msisdn, started_at, max(initiated_at) AS ended_at, count(*) AS transactions,
    peak_in_window, count(DISTINCT receiver_msisdn) AS receivers
FROM episodes
JOIN silver_transactions USING (sender_msisdn)
WHERE initiated_at BETWEEN started_at AND last_start + INTERVAL 10 MINUTE
GROUP BY ALL
