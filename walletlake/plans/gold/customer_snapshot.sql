SELECT * EXCLUDE (run_at, is_first, opens),
    md5(customer_id || '|' || strftime(run_at, '%Y-%m-%d %H:%M:%S')) AS scd_id,
    run_at AS updated_at, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY customer_id ORDER BY run_at) AS valid_to
FROM customer_states
WHERE opens
