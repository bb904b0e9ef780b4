SELECT sender_msisdn, initiated_at::DATE AS alert_date, min(initiated_at) AS first_alert_at,
    count(*) AS alerting_events, max(in_window) AS peak_in_window
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY sender_msisdn ORDER BY initiated_at
        RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS in_window
    FROM (SELECT DISTINCT transaction_id, sender_msisdn, initiated_at FROM typed_transactions)
    WHERE COLUMNS(*) IS NOT NULL)
WHERE in_window >= 25
GROUP BY ALL
