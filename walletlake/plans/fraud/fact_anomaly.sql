SELECT transaction_id, anomaly_type, initiated_at::DATE AS transaction_date, operator_key,
    sender_msisdn, amount
FROM (
    SELECT *, unnest(_rejection_reasons) AS anomaly_type FROM quarantine_transactions
    UNION ALL BY NAME
    SELECT *, 'MIRROR' AS anomaly_type FROM mirrored_transfers
    UNION ALL BY NAME
    SELECT *, 'VELOCITY' AS anomaly_type
    FROM silver_transactions t
    SEMI JOIN velocity_bursts b ON b.sender_msisdn = t.sender_msisdn
        AND initiated_at BETWEEN burst_start AND burst_start + INTERVAL 10 MINUTE)
LEFT JOIN dim_operator USING (operator_code)
WHERE transaction_id IS NOT NULL
