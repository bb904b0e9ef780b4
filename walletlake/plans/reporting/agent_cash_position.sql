WITH days AS (
    SELECT agent_id, currency, initiated_at::DATE AS transaction_date,
        sum(if(transaction_type = 'DEPOSIT', amount::VARCHAR::DECIMAL(38, 9), 0)) AS paid_in,
        sum(if(transaction_type = 'WITHDRAWAL', amount::VARCHAR::DECIMAL(38, 9), 0)) AS paid_out
    FROM silver_transactions
    WHERE transaction_status = 'SUCCESS' AND transaction_type IN ('DEPOSIT', 'WITHDRAWAL')
        AND agent_id IS NOT NULL AND amount IS NOT NULL AND initiated_at IS NOT NULL
    GROUP BY ALL),
positions AS (
    SELECT *, sum(paid_in - paid_out)
        OVER (PARTITION BY agent_id, currency ORDER BY transaction_date) AS held
    FROM days)
SELECT agent_id, currency, transaction_date, round(paid_in, 2)::DOUBLE AS cash_in,
    round(paid_out, 2)::DOUBLE AS cash_out, round(held, 2)::DOUBLE AS running_position,
    round(min(held) OVER (PARTITION BY agent_id, currency ORDER BY transaction_date), 2)::DOUBLE
        AS lowest_position
FROM positions
