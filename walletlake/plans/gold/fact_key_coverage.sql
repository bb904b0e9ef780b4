SELECT transaction_date, count(*) AS transactions,
    count(*) FILTER (matches = 1) AS one_customer,
    count(*) FILTER (matches > 1) AS several_customers,
    count(*) FILTER (sender_msisdn IS NULL) AS no_sender,
    count(*) FILTER (sender_msisdn IS NOT NULL AND msisdn IS NULL) AS unknown_sender,
    count(*) FILTER (matches = 0 AND msisdn IS NOT NULL) AS outside_validity,
    count(*) FILTER (operator_key IS NULL) AS no_operator
FROM (
    SELECT transaction_date, transaction_id, operator_key, count(customer_key) AS matches
    FROM fact_transaction
    GROUP BY ALL)
JOIN silver_transactions USING (transaction_id)
LEFT JOIN (SELECT DISTINCT msisdn FROM dim_customer) ON msisdn = sender_msisdn
GROUP BY ALL
