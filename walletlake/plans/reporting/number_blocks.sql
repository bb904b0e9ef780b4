SELECT prefix, operator_code
FROM (
    SELECT normal_phone(p.prefix) AS prefix, upper(strip_space(p.operator_code)) AS operator_code,
        delivery_date
    FROM number_prefixes p)
WHERE regexp_full_match(prefix, '\+\d{4,9}')
    AND operator_code IN (SELECT operator_code FROM silver_operators)
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY delivery_date DESC, operator_code) = 1
