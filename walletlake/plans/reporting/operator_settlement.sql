WITH transfers AS (
    SELECT initiated_at::DATE AS transaction_date, currency, amount::DECIMAL(30, 6) AS money,
        operator_code AS payer,
        coalesce(
            (SELECT arg_max(b.operator_code, length(b.prefix)) FROM number_blocks b
                WHERE starts_with(t.receiver_msisdn, b.prefix)),
            (SELECT s.operator_code FROM silver_transactions s
                WHERE s.sender_msisdn = t.receiver_msisdn
                    AND s.operator_code IN (SELECT operator_code FROM silver_operators)
                ORDER BY s.initiated_at DESC NULLS LAST, s.operator_code DESC LIMIT 1)) AS payee
    FROM silver_transactions t
    WHERE transaction_status = 'SUCCESS' AND transaction_type = 'TRANSFER' AND amount IS NOT NULL)
SELECT transaction_date, currency, operator_code, other_operator_code,
    round(sum(outward), 2)::DOUBLE AS paid, round(sum(inward), 2)::DOUBLE AS received,
    round(sum(inward - outward), 2)::DOUBLE AS net_position
FROM (
    SELECT transaction_date, currency, payer AS operator_code, payee AS other_operator_code,
        money AS outward, 0 AS inward
    FROM transfers
    UNION ALL
    SELECT transaction_date, currency, payee, payer, 0, money FROM transfers)
WHERE operator_code IS DISTINCT FROM other_operator_code
GROUP BY ALL
