SELECT a.transaction_id AS transaction_id_a, b.transaction_id AS transaction_id_b,
    max(a.amount) AS amount,
    min(abs(epoch_us(a.initiated_at) - epoch_us(b.initiated_at))) / 1e6 AS delta_seconds
FROM typed_transactions a
JOIN typed_transactions b ON a.sender_msisdn = b.receiver_msisdn
    AND a.receiver_msisdn = b.sender_msisdn AND a.amount = b.amount
    AND a.transaction_id < b.transaction_id
    AND abs(epoch_us(a.initiated_at) - epoch_us(b.initiated_at)) <= 60000000
WHERE a.transaction_type = 'TRANSFER' AND b.transaction_type = 'TRANSFER'
GROUP BY ALL
