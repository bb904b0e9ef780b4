SELECT v.customer_id, v.customer_status AS status_then, count(*) AS transactions,
    min(initiated_at) AS first_at, max(initiated_at) AS last_at, max(amount) AS largest_amount,
    today.customer_status AS status_now
FROM fact_transaction
JOIN dim_customer v USING (customer_key)
JOIN dim_customer today ON today.customer_id = v.customer_id AND today.is_current
WHERE transaction_status = 'SUCCESS' AND v.customer_status IN ('SUSPENDED', 'CLOSED')
GROUP BY ALL
