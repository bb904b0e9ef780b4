SELECT row_number() OVER (ORDER BY customer_id, valid_from) AS customer_key,
    * EXCLUDE (scd_id, updated_at), valid_to IS NULL AS is_current
FROM customer_snapshot
