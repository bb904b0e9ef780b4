SELECT operator_code, currency,
    list_max([days FOR days IN [0, 2, 7, 30] IF days <= DATE '2026-04-01' - initiated_at::DATE])
        AS least_age_days,
    count(*) AS transactions, coalesce(sum(amount), 0) AS total_amount, min(initiated_at) AS oldest_at
FROM silver_transactions
WHERE transaction_status = 'PENDING'
GROUP BY operator_code, currency, least_age_days
