SELECT * EXCLUDE (transactions), year IS NOT NULL AS in_calendar,
    coalesce(transactions, 0) AS transactions
FROM dim_date
FULL JOIN (
    SELECT initiated_at::DATE AS full_date, count(*) AS transactions
    FROM silver_transactions
    GROUP BY ALL) USING (full_date)
