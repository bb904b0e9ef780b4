WITH seen AS (
    SELECT s.run_at, s.is_first, s.opens,
        (s.msisdn, s.first_name, s.last_name, s.birth_date, s.registration_date, s.country_code)
        IS DISTINCT FROM
        (v.msisdn, v.first_name, v.last_name, v.birth_date, v.registration_date, v.country_code)
            AS stale
    FROM customer_states s
    JOIN customer_snapshot v ON v.customer_id = s.customer_id
        AND v.valid_from <= s.run_at AND (v.valid_to IS NULL OR s.run_at < v.valid_to))
SELECT run_date, count(run_at) AS source_customers,
    count(*) FILTER (is_first) AS new_customers,
    count(*) FILTER (opens AND NOT is_first) AS changed_customers,
    count(*) FILTER (NOT opens) AS unchanged_customers,
    count(*) FILTER (stale) AS stale_customers,
    (SELECT count(DISTINCT customer_id) FROM customer_snapshot WHERE valid_from <= run_date)
        - count(run_at) AS absent_customers,
    (SELECT count(*) FROM customer_snapshot WHERE valid_from <= run_date) AS total_versions
FROM (SELECT DISTINCT delivery_date AS run_date FROM customer_extracts)
LEFT JOIN seen ON run_at = run_date
GROUP BY run_date
