SELECT * EXCLUDE (delivery_date)
FROM (
    SELECT * REPLACE (
        read_number(transaction_limit_daily) AS transaction_limit_daily,
        read_number(transaction_limit_monthly) AS transaction_limit_monthly,
        read_date(service_start_date) AS service_start_date)
    FROM wallet_operators
    WHERE operator_code IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY operator_code
    ORDER BY delivery_date DESC, operator_name, country_code, license_number,
        transaction_limit_daily, transaction_limit_monthly, service_start_date) = 1
