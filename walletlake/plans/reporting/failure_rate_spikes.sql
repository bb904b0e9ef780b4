WITH decided AS (
    SELECT operator_code, initiated_at::DATE AS transaction_date, error_code,
        transaction_status = 'FAILED' AS failed
    FROM silver_transactions SEMI JOIN silver_operators USING (operator_code)
    WHERE transaction_status IN ('SUCCESS', 'FAILED') AND initiated_at IS NOT NULL),
days AS (
    SELECT operator_code, transaction_date, count(*) AS attempts,
        count(*) FILTER (failed) AS failures
    FROM decided
    GROUP BY ALL),
errors AS (
    SELECT operator_code, transaction_date, first(error_code ORDER BY n DESC, error_code) AS top_error
    FROM (SELECT *, count(*) AS n FROM decided WHERE failed AND error_code IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
rates AS (
    SELECT *, failures / attempts AS failure_rate, (
        SELECT sum(failures) / sum(attempts) FROM days earlier
        WHERE earlier.operator_code = d.operator_code
            AND d.transaction_date - earlier.transaction_date BETWEEN 1 AND 7) AS baseline_rate
    FROM days d)
SELECT rates.*, coalesce(attempts >= 20 AND failure_rate > 2 * baseline_rate, false) AS is_spike,
    top_error
FROM rates
LEFT JOIN errors USING (operator_code, transaction_date)
