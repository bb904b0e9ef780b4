SELECT operator_code, transaction_limit_daily AS daily_limit, count(*) AS row_count,
    count(*) FILTER (amount < 0) AS negative_rows,
    count(*) FILTER (amount > transaction_limit_daily) AS over_limit_rows,
    count(*) FILTER (amount IS NULL) AS no_amount_rows,
    100 * (negative_rows + over_limit_rows) / row_count AS anomaly_pct
FROM typed_transactions
LEFT JOIN silver_operators USING (operator_code)
GROUP BY operator_code, transaction_limit_daily
