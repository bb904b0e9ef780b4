WITH sides AS (
    SELECT initiated_at, unnest([sender_msisdn, receiver_msisdn]) AS msisdn,
        unnest([receiver_msisdn, sender_msisdn]) AS other, unnest([true, false]) AS sends
    FROM silver_transactions
    WHERE transaction_status = 'SUCCESS' AND initiated_at < TIMESTAMP '2026-04-01')
SELECT customer_id, count(*) FILTER (sends) AS sent, count(*) FILTER (NOT sends) AS received,
    count(DISTINCT nullif(other, msisdn)) AS counterparties,
    count(DISTINCT initiated_at::DATE) AS active_days,
    max(initiated_at) FILTER (sends) AS last_sent_at,
    last_sent_at IS NULL OR last_sent_at < TIMESTAMP '2026-03-02' AS is_dormant
FROM silver_customers
LEFT JOIN sides USING (msisdn)
GROUP BY customer_id
