WITH typed_cells AS (
    SELECT 'transactions' AS dataset, column_name, text, delivery_date FROM wallet_transactions
    UNPIVOT (text FOR column_name IN (amount, initiated_at, completed_at))
    UNION ALL
    SELECT 'customers', column_name, text, delivery_date FROM wallet_customers
    UNPIVOT (text FOR column_name IN (registration_date, account_balance))
    UNION ALL
    SELECT 'agents', column_name, text, delivery_date FROM wallet_agents
    UNPIVOT (text FOR column_name IN (latitude, longitude, onboarding_date))
    UNION ALL
    SELECT 'operators', column_name, text, delivery_date FROM wallet_operators
    UNPIVOT (text FOR column_name IN (transaction_limit_daily, transaction_limit_monthly, service_start_date))
    UNION ALL
    SELECT 'fx_rates', column_name, text, delivery_date FROM fx_rates
    UNPIVOT (text FOR column_name IN (rate_date, exchange_rate)))
SELECT dataset, column_name,
    regexp_replace(regexp_replace(text, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS text_shape,
    count(*) AS row_count, min(text) AS example,
    min(delivery_date) AS first_delivery, max(delivery_date) AS last_delivery
FROM typed_cells
WHERE CASE
    WHEN ends_with(column_name, '_at') THEN read_time(text) IS NULL
    WHEN ends_with(column_name, '_date') THEN read_date(text) IS NULL
    ELSE read_number(text) IS NULL END
GROUP BY ALL
