WITH rates AS (
    SELECT rate_date, first(rate ORDER BY delivery_date DESC, rate) AS rate
    FROM (
        SELECT read_date(rate_date) AS rate_date, read_number(exchange_rate) AS rate, delivery_date
        FROM fx_rates)
    WHERE rate > 0
    GROUP BY ALL)
SELECT transaction_id, currency, amount, rate_date,
    if(currency = 'XOF', 1, rate) AS exchange_rate, amount * exchange_rate AS amount_xof
FROM (
    SELECT *, (
        SELECT max(rate_date) FROM rates
        WHERE currency = 'GNF' AND rate_date <= initiated_at::DATE) AS rate_date
    FROM silver_transactions)
LEFT JOIN rates USING (rate_date)
