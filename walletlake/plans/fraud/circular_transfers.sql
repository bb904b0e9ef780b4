WITH transfers AS (
    SELECT * FROM silver_transactions
    WHERE transaction_type = 'TRANSFER' AND sender_msisdn <> receiver_msisdn)
SELECT a.transaction_id AS first_id, b.transaction_id AS second_id, c.transaction_id AS third_id,
    a.sender_msisdn AS wallet_a, b.sender_msisdn AS wallet_b, c.sender_msisdn AS wallet_c,
    a.amount, a.initiated_at AS started_at, c.initiated_at AS ended_at
FROM transfers a
JOIN transfers b ON b.sender_msisdn = a.receiver_msisdn AND b.amount = a.amount
    AND b.initiated_at > a.initiated_at
JOIN transfers c ON c.sender_msisdn = b.receiver_msisdn AND c.amount = a.amount
    AND c.initiated_at > b.initiated_at AND c.receiver_msisdn = a.sender_msisdn
WHERE c.initiated_at <= a.initiated_at + INTERVAL 1 HOUR
