WITH moves AS (
    SELECT *, initiated_at::DATE AS transaction_date, amount::VARCHAR::DECIMAL(30, 9) AS exact
    FROM silver_transactions
    WHERE transaction_status = 'SUCCESS' AND amount > 0
        AND (transaction_type = 'WITHDRAWAL'
            OR transaction_type = 'TRANSFER' AND sender_msisdn <> receiver_msisdn)),
inward AS (
    SELECT receiver_msisdn AS msisdn, currency, transaction_date, count(*) AS receipts,
        sum(exact) AS money, min(initiated_at) AS first_received_at
    FROM moves WHERE transaction_type = 'TRANSFER' GROUP BY ALL),
outward AS (
    SELECT sender_msisdn, currency, transaction_date, sum(exact) AS money, max(initiated_at) AS last_moved_at
    FROM moves GROUP BY ALL)
SELECT msisdn, i.currency, i.transaction_date, receipts, round(i.money, 2)::DOUBLE AS received,
    round(o.money, 2)::DOUBLE AS moved_on, first_received_at, last_moved_at
FROM inward i
JOIN outward o ON sender_msisdn = msisdn AND o.transaction_date = i.transaction_date
    AND o.currency IS NOT DISTINCT FROM i.currency
WHERE first_received_at < last_moved_at AND 10 * abs(o.money - i.money) <= i.money
