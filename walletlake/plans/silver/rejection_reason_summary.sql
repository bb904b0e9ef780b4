WITH rejected AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, country_code) AS quarantined
    FROM (
        SELECT 'transactions' AS dataset, country_code, _rejection_reasons
        FROM quarantine_transactions
        UNION ALL SELECT 'customers', country_code, _rejection_reasons FROM quarantine_customers))
SELECT dataset, country_code, reason, count(*) AS rejected_rows,
    count(*) FILTER (len(_rejection_reasons) = 1) AS sole_reason_rows,
    100 * count(*) / any_value(quarantined) AS pct_of_quarantine
FROM (SELECT *, unnest(_rejection_reasons) AS reason FROM rejected)
GROUP BY ALL
