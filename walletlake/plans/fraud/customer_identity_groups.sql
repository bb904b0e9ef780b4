WITH RECURSIVE people AS (
    SELECT customer_id, if(valid_phone(msisdn), msisdn, NULL) AS phone,
        nullif(lower(strip_space(first_name)), '') AS given,
        nullif(lower(strip_space(last_name)), '') AS family, read_date(birth_date) AS born
    FROM silver_customers),
links AS (
    SELECT a.customer_id, b.customer_id AS other FROM people a JOIN people b USING (phone)
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (given, family, born)),
reached (origin, customer_id) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT origin, other FROM reached JOIN links USING (customer_id))
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
