SELECT month_end, country_code, customer_status, count(*) AS customers,
    sum(if(account_balance > 0, account_balance, 0)) AS funds_held,
    sum(if(account_balance < 0, account_balance, 0)) AS overdrawn,
    count(*) - count(account_balance) AS unknown_balances
FROM (SELECT unnest(['2026-01-31', '2026-02-28', '2026-03-31'])::DATE AS month_end)
JOIN dim_customer ON valid_from <= month_end + TIME '23:59:59'
    AND month_end + TIME '23:59:59' < coalesce(valid_to, 'infinity')
GROUP BY ALL
