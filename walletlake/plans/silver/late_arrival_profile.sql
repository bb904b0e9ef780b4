SELECT *, sum(transactions) OVER (PARTITION BY operator_code ORDER BY lag_days)
    / sum(transactions) OVER (PARTITION BY operator_code) AS arrived_share
FROM (
    SELECT operator_code, (first_delivery - initiated_at::DATE)::INTEGER AS lag_days,
        count(*) AS transactions
    FROM silver_transactions
    JOIN (
        SELECT transaction_id, min(delivery_date) AS first_delivery
        FROM wallet_transactions
        GROUP BY ALL) USING (transaction_id)
    WHERE initiated_at IS NOT NULL
    GROUP BY ALL)
