WITH transfers AS (
    SELECT transaction_id, sender_msisdn, receiver_msisdn, read_number(amount) AS amount,
        epoch_us(read_time(initiated_at)) AS micros
    FROM wallet_transactions
    WHERE transaction_type = 'TRANSFER')
SELECT a.transaction_id AS transaction_id_a, b.transaction_id AS transaction_id_b,
    a.sender_msisdn, a.receiver_msisdn, a.amount,
    min(abs(a.micros - b.micros)) / 1e6 AS delta_seconds, count(*) AS row_pairs
FROM transfers a
JOIN transfers b ON a.sender_msisdn = b.receiver_msisdn AND a.receiver_msisdn = b.sender_msisdn
    AND a.amount = b.amount AND a.transaction_id < b.transaction_id
    AND abs(a.micros - b.micros) <= 60000000
GROUP BY ALL
