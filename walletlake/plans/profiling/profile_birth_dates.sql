SELECT birth_class, count(kind) AS row_count,
    100 * count(kind) / (SELECT nullif(count(*), 0) FROM wallet_customers) AS pct,
    birth_class NOT IN ('MISSING', 'VALID') AS is_suspicious
FROM (SELECT unnest(['MISSING', 'UNREADABLE', 'TOO_OLD', 'FUTURE', 'VALID']) AS birth_class)
LEFT JOIN (
    SELECT read_date(birth_date) AS born,
        CASE WHEN birth_date IS NULL THEN 'MISSING'
            WHEN born IS NULL THEN 'UNREADABLE'
            WHEN born < DATE '1920-01-01' THEN 'TOO_OLD'
            WHEN born > DATE '2026-04-01' THEN 'FUTURE' ELSE 'VALID' END AS kind
    FROM wallet_customers) ON kind = birth_class
GROUP BY birth_class
