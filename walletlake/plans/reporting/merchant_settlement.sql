SELECT partner_merchant_id, currency, coalesce(completed_at, initiated_at)::DATE AS settlement_date,
    count(*) AS payments, count(*) - count(t.amount) AS unknown_amounts,
    coalesce(round(sum(t.amount::DECIMAL(38, 6)), 2), 0)::DOUBLE AS amount,
    coalesce(round(sum(read_number(t.fees)::DECIMAL(38, 6)), 2), 0)::DOUBLE AS fees
FROM silver_transactions t
WHERE transaction_status = 'SUCCESS' AND transaction_type = 'PAYMENT'
GROUP BY ALL
