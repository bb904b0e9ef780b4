-- The clean transfers that another one mirrors.
SELECT a.*
FROM silver_transactions a
SEMI JOIN silver_transactions b ON b.transaction_type = a.transaction_type
    AND a.sender_msisdn = b.receiver_msisdn AND a.receiver_msisdn = b.sender_msisdn
    AND a.amount = b.amount AND a.transaction_id <> b.transaction_id
    AND abs(epoch_us(a.initiated_at) - epoch_us(b.initiated_at)) <= 60000000
WHERE a.transaction_type = 'TRANSFER'
