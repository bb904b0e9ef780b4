SELECT sender_msisdn, transaction_type, counterparty, currency, amount,
    initiated_at::DATE AS transaction_date, count(*) AS repeats, min(initiated_at) AS first_repeat_at
FROM (
    SELECT *, coalesce(receiver_msisdn, agent_id, partner_merchant_id) AS counterparty
    FROM silver_transactions
    WHERE transaction_status = 'SUCCESS' AND amount > 0
        AND sender_msisdn IS NOT NULL AND counterparty IS NOT NULL
    QUALIFY initiated_at <= INTERVAL 2 MINUTE + lag(initiated_at) OVER (
        PARTITION BY sender_msisdn, transaction_type, counterparty, currency, amount
        ORDER BY initiated_at))
GROUP BY ALL
