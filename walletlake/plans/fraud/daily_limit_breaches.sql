SELECT sender_msisdn, operator_code, initiated_at::DATE AS transaction_date,
    count(*) AS transactions, round(sum(exact), 2)::DOUBLE AS total_amount,
    max(amount) AS largest_amount, transaction_limit_daily AS daily_limit
FROM limited_spending
GROUP BY sender_msisdn, operator_code, transaction_date, transaction_limit_daily
HAVING total_amount > transaction_limit_daily
