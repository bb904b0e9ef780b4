SELECT cohort_month, activity_month,
    date_diff('month', cohort_month, activity_month)::INTEGER AS months_since,
    count(*) AS cohort_size, count(sender_msisdn) AS active_customers,
    active_customers / cohort_size AS retention
FROM (SELECT date_trunc('month', registration_date)::DATE AS cohort_month, msisdn FROM silver_customers)
JOIN (SELECT unnest(['2026-01-01', '2026-02-01', '2026-03-01'])::DATE AS activity_month)
    ON activity_month >= cohort_month
LEFT JOIN (
    SELECT DISTINCT sender_msisdn, date_trunc('month', initiated_at)::DATE AS sent_in
    FROM silver_transactions
    WHERE transaction_status = 'SUCCESS') ON sender_msisdn = msisdn AND sent_in = activity_month
GROUP BY cohort_month, activity_month
