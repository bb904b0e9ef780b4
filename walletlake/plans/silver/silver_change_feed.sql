WITH states AS (
    SELECT days.delivery_date, days.transaction_id,
        CASE WHEN len(_rejection_reasons) = 0 THEN struct_pack(
            transaction_ref, transaction_type, sender_msisdn, receiver_msisdn, agent_id, amount,
            currency, fees, operator_code, country_code, transaction_status, initiated_at,
            completed_at, channel, device_imei_hash, error_code, partner_merchant_id) END AS later
    FROM (SELECT DISTINCT transaction_id, delivery_date FROM wallet_transactions) days
    JOIN judged_transactions t
        ON t.transaction_id = days.transaction_id AND t.delivery_date <= days.delivery_date
    QUALIFY place = min(place) OVER (PARTITION BY days.transaction_id, days.delivery_date))
SELECT delivery_date, transaction_id,
    CASE WHEN earlier IS NULL THEN 'INSERT' WHEN later IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_type,
    earlier.amount AS old_amount, later.amount AS new_amount,
    earlier.transaction_status AS old_status, later.transaction_status AS new_status
FROM (
    SELECT *, lag(later) OVER (PARTITION BY transaction_id ORDER BY delivery_date) AS earlier
    FROM states)
WHERE earlier IS DISTINCT FROM later
