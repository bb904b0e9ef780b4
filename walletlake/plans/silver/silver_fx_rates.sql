SELECT DISTINCT read_date(rate_date) AS rate_date, read_number(exchange_rate) AS exchange_rate
FROM fx_rates
