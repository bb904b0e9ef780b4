-- The successes that count towards an operator's limits, with their amounts as exact decimals.
SELECT sender_msisdn, operator_code, transaction_id, initiated_at, amount,
    amount::VARCHAR::DECIMAL(38, 9) AS exact, transaction_limit_daily, transaction_limit_monthly
FROM silver_transactions
JOIN silver_operators USING (operator_code)
WHERE transaction_status = 'SUCCESS'
    AND sender_msisdn IS NOT NULL AND amount IS NOT NULL AND initiated_at IS NOT NULL
