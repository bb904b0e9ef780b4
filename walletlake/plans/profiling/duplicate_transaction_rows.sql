SELECT *, count(*) OVER same_id AS copies,
    (delivery_date - min(delivery_date) OVER same_id)::INTEGER AS days_after_first
FROM wallet_transactions
WINDOW same_id AS (PARTITION BY transaction_id)
QUALIFY copies > 1
