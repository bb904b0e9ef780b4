WITH instants AS (
    SELECT msisdn, valid_from AS instant FROM dim_customer
    UNION SELECT msisdn, valid_to FROM dim_customer WHERE valid_to IS NOT NULL),
holders AS (
    SELECT i.msisdn, instant, count(customer_id) AS n, list(customer_id) AS ids
    FROM instants i
    LEFT JOIN dim_customer v ON v.msisdn = i.msisdn
        AND valid_from <= instant AND instant < coalesce(valid_to, 'infinity')
    GROUP BY ALL)
SELECT msisdn, min(instant) AS shared_from, shared_to,
    list_sort(list_distinct(flatten(list(ids)))) AS customer_ids, max(n) AS peak_customers
FROM (
    SELECT *, (
        SELECT min(instant) FROM holders later
        WHERE later.msisdn = h.msisdn AND later.instant > h.instant AND later.n < 2) AS shared_to
    FROM holders h
    WHERE n > 1)
GROUP BY ALL
