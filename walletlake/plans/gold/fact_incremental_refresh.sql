WITH first_load AS (
    SELECT * FROM judged_transactions
    WHERE delivery_date <= DATE '2026-03-15'
    QUALIFY place = min(place) OVER (PARTITION BY transaction_id) AND len(_rejection_reasons) = 0),
earlier AS (
    SELECT initiated_at::DATE AS transaction_date, customer_key, agent_key, operator_key,
        transaction_id, transaction_type, channel, amount, fees, currency, transaction_status,
        initiated_at, completed_at
    FROM first_load t
    LEFT JOIN dim_agent USING (agent_id)
    LEFT JOIN dim_operator o ON o.operator_code = t.operator_code
    LEFT JOIN dim_customer ON msisdn = sender_msisdn
        AND valid_from <= initiated_at AND initiated_at < coalesce(valid_to, 'infinity'))
SELECT transaction_date,
    count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'after') AS rows_after,
    count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'gone') AS rows_removed
FROM (
    SELECT *, 'before' AS kind FROM earlier
    UNION ALL SELECT *, 'after' FROM fact_transaction
    UNION ALL SELECT *, 'added' FROM (FROM fact_transaction EXCEPT FROM earlier)
    UNION ALL SELECT *, 'gone' FROM (FROM earlier EXCEPT FROM fact_transaction))
GROUP BY ALL
