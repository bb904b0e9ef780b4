SELECT date_trunc('hour', instant) AS hour_start, operator_code, currency, count(*) AS record_count,
    count(*) FILTER (transaction_status = 'FAILED') AS failed_records,
    sum(if(transaction_status = 'SUCCESS' AND money > 0, money, 0)) AS success_amount
FROM (
    SELECT DISTINCT * EXCLUDE (delivery_date), read_time(initiated_at) AS instant,
        read_number(amount) AS money
    FROM wallet_transactions)
WHERE instant IS NOT NULL
GROUP BY ALL
