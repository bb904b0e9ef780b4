WITH limits AS (
    SELECT operator_code, delivery_date::TIMESTAMP AS known_from,
        first(daily ORDER BY operator_name, country_code, license_number, daily) AS limit_then
    FROM (SELECT *, read_number(transaction_limit_daily) AS daily FROM wallet_operators)
    GROUP BY ALL)
SELECT transaction_id, t.operator_code, initiated_at, amount,
    if(len(_rejection_reasons) = 0, 'silver', 'quarantine') AS layer,
    limit_then, transaction_limit_daily AS limit_now
FROM judged_transactions t
JOIN limits l ON l.operator_code = t.operator_code AND known_from <= initiated_at
WHERE place = 1 AND transaction_id IS NOT NULL
QUALIFY known_from = max(known_from) OVER (PARTITION BY transaction_id)
    AND coalesce(amount > limit_then, false) <> coalesce(amount > transaction_limit_daily, false)
