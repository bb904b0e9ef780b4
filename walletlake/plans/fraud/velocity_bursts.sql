-- The instants at which a sender starts ten minutes with 25 or more clean transactions.
SELECT DISTINCT sender_msisdn, initiated_at AS burst_start, count(*) OVER (
    PARTITION BY sender_msisdn ORDER BY initiated_at
    RANGE BETWEEN CURRENT ROW AND INTERVAL 10 MINUTE FOLLOWING) AS burst_size
FROM silver_transactions
WHERE sender_msisdn IS NOT NULL AND initiated_at IS NOT NULL
QUALIFY burst_size >= 25
