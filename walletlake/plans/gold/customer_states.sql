-- The valid customers of each extract, marked where a tracked column differs from the time before.
SELECT * EXCLUDE (extract_date, _rejection_reasons), extract_date::TIMESTAMP AS run_at,
    row_number() OVER runs = 1 AS is_first,
    row_number() OVER runs = 1
        OR kyc_level IS DISTINCT FROM lag(kyc_level) OVER runs
        OR customer_status IS DISTINCT FROM lag(customer_status) OVER runs
        OR account_balance IS DISTINCT FROM lag(account_balance) OVER runs
        OR region IS DISTINCT FROM lag(region) OVER runs AS opens
FROM judged_customers
WHERE extract_date IS NOT NULL AND len(_rejection_reasons) = 0
WINDOW runs AS (PARTITION BY customer_id ORDER BY extract_date)
