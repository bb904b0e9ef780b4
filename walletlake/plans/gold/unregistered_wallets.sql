SELECT sender_msisdn AS msisdn, currency, count(*) AS transactions,
    coalesce(sum(amount), 0) AS total_amount, min(initiated_at) AS first_at, max(initiated_at) AS last_at
FROM silver_transactions
WHERE transaction_status = 'SUCCESS' AND sender_msisdn IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM customer_snapshot v WHERE v.msisdn = sender_msisdn)
GROUP BY ALL
