SELECT initiated_at::DATE AS transaction_date, operator_code, currency, count(*) AS transactions,
    count(*) FILTER (ok) AS succeeded,
    count(*) FILTER (transaction_status = 'FAILED') AS failed,
    count(*) FILTER (transaction_status = 'PENDING') AS pending,
    count(DISTINCT sender_msisdn) AS active_senders,
    coalesce(sum(amount) FILTER (ok), 0) AS success_amount,
    coalesce(sum(read_number(fees)) FILTER (ok), 0) AS success_fees,
    median(duration) FILTER (ok AND duration >= 0) AS median_seconds
FROM (
    SELECT *, transaction_status = 'SUCCESS' AS ok,
        (epoch_us(completed_at) - epoch_us(initiated_at)) / 1e6 AS duration
    FROM silver_transactions)
GROUP BY ALL
