SELECT *,
    100 * sum(if(format_class IN ('NULL', 'E164_VALID'), 0, row_count)) OVER per_column
        / sum(if(format_class = 'NULL', NULL, row_count)) OVER per_column AS anomaly_pct
FROM (
    SELECT column_name,
        CASE WHEN phone IS NULL THEN 'NULL'
            WHEN valid_phone(phone) THEN 'E164_VALID'
            WHEN phone LIKE '00%' THEN 'PREFIX_00'
            WHEN phone LIKE '% %' THEN 'CONTAINS_SPACE'
            WHEN regexp_full_match(phone, '\d+') THEN 'MISSING_PLUS'
            ELSE 'OTHER_INVALID' END AS format_class,
        count(*) AS row_count
    FROM (SELECT column_name, strip_space(value) AS phone FROM raw_cells)
    WHERE column_name LIKE '%msisdn'
    GROUP BY ALL)
WINDOW per_column AS (PARTITION BY column_name)
