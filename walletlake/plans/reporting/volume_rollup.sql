SELECT detail_level, currency, if(detail_level > 1, country_code, NULL) AS country_code,
    if(detail_level > 2, transaction_type, NULL) AS transaction_type,
    if(detail_level > 3, channel, NULL) AS channel, count(*) AS transactions,
    count(DISTINCT sender_msisdn) AS senders, coalesce(sum(amount), 0) AS total_amount
FROM silver_transactions, (VALUES (1), (2), (3), (4)) levels (detail_level)
WHERE transaction_status = 'SUCCESS'
GROUP BY ALL
