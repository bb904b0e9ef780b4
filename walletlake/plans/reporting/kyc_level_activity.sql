SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency,
    v.kyc_level AS kyc_then, today.kyc_level AS kyc_now, count(*) AS transactions,
    count(DISTINCT v.customer_id) AS customers, coalesce(sum(amount), 0) AS total_amount
FROM fact_transaction
JOIN dim_date ON full_date = transaction_date
JOIN dim_customer v USING (customer_key)
JOIN dim_customer today ON today.customer_id = v.customer_id AND today.is_current
WHERE transaction_status = 'SUCCESS'
GROUP BY ALL
