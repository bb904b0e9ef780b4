-- Every raw transaction row, typed and with normalised phone numbers.
SELECT * REPLACE (
    normal_phone(sender_msisdn) AS sender_msisdn,
    normal_phone(receiver_msisdn) AS receiver_msisdn,
    read_number(amount) AS amount,
    read_time(initiated_at) AS initiated_at,
    read_time(completed_at) AS completed_at)
FROM wallet_transactions
