SELECT raw_msisdn, msisdn, valid_phone(msisdn) AS is_valid, occurrences,
    count(*) OVER (PARTITION BY msisdn) AS spellings
FROM (
    SELECT value AS raw_msisdn, normal_phone(value) AS msisdn, count(*) AS occurrences
    FROM raw_cells
    WHERE column_name LIKE '%msisdn' AND value IS NOT NULL
    GROUP BY value)
